"""Training-data preparation: token files, packing, deduplication, search, scans and classifiers."""
