"""sparkloom: DataFrame jobs for flight, citation, mail, log, basket, rating, page and rental data.

Every job is a function from DataFrames (or a table folder) to a DataFrame, planned by
Catalyst and executed by Spark. See README.md for the catalogue.
"""

__version__ = "0.1.0"
