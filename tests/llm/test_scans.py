"""Secrets, repeated lines, URL rules and benchmark passages on small made-up rows."""

import base64
import gzip
import hashlib
import re
import time
import zlib

import numpy as np

from sparkloom.llm.decontaminate import contamination
from sparkloom.llm.linededup import remove_repeated_lines
from sparkloom.llm.secretscan import find_secrets, scan_documents
from sparkloom.llm.urlrules import judge_urls

# All credentials in this file are made up for the test.
PLAIN = 'é password = "hunter2hunter"'


def found(text):
    base, spans = find_secrets(text)
    return [text[a:b] for a, _, b in base], [text[a:b] for a, _, b in spans]


def test_secrets_in_the_text():
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    assert found(f"{PLAIN} {key} {digits} secret=token: abcdefgh")[0] == [
        'password = "hunter2hunter', key, digits]
    assert found("TOKEN:abcdef AKIA123 abcdef api_key=abc ſecret=abcdefgh")[0] == ["TOKEN:abcdef"]


def test_secrets_in_layers():
    url = "".join(f"%{b:02X}" for b in PLAIN.encode())
    escaped = "".join(f"\\u{ord(c):04x}" for c in PLAIN)
    assert found(f"see {url} ok") == ([], [url[9:-3]])
    assert found(f"see {escaped} ok") == ([], [escaped[12:-6]])
    packed = base64.b64encode(gzip.compress(PLAIN.encode() * 2, mtime=0)).decode()
    assert found(f"see {packed} ok")[1] == [packed]
    twice = base64.b64encode(url.encode()).decode().replace("=", "%3D")
    assert found(f"see {twice} ok")[1] == [twice]
    assert found("100%25 sure, \\u0041 %zz thehetionthatonthesh")[1] == []


def test_secrets_that_the_next_layer_would_hide():
    assert found("token%3DdXNlcjpwYXNzd29yZA==")[1] == ["token%3DdXNlcjpwYXNzd29yZA=="]
    assert found("token\\u003ddXNlcjpwYXNzd29yZA==")[1] == ["token\\u003ddXNlcjpwYXNzd29yZA=="]


def test_secrets_in_text_that_looks_compressed_and_in_data_compressed_twice():
    for raw in (b"x-api_key: abcdef123456", gzip.compress(zlib.compress(gzip.compress(PLAIN.encode()))), zlib.compress(b"x-" + PLAIN.encode())):
        run = base64.b64encode(raw).decode()
        assert found(f"see {run} ok")[1] == [run]


def test_secrets_in_base64_joined_to_other_text():
    plain = base64.b64encode(b"password=hunter2hunter>>>??").decode()
    packed = base64.b64encode(gzip.compress(PLAIN.encode(), mtime=0)).decode().rstrip("=")
    for run in (plain, packed):
        for before, after in (("https://example.io/", ""), ("id-", ""), ("key_", ""), ("https://example.io/a/", "/download-now"), ("", "/x")):
            (secret,) = found(f"{before}{run}{after} ok")[1]
            assert secret in run + after and secret.startswith(run), (before, after)
    assert found(f"a/{plain}/{packed}/{plain}/b")[1] == [plain, packed, plain]


def test_long_runs_with_many_joints_are_read_quickly():
    segment = base64.b64encode(b"nothing to see in this segment of a path").decode().rstrip("=")
    noise = base64.b64encode(np.random.default_rng(0).bytes(1_000_000)).decode()
    began = time.process_time()
    assert found(f"{'/'.join([segment] * 20_000)} {noise}") == ([], [])
    assert time.process_time() - began < 20


def test_secrets_in_wrapped_base64():
    lines = base64.encodebytes(b"nothing here, nothing there, and then after some more words " + PLAIN.encode()).decode().strip()
    packed = base64.encodebytes(gzip.compress(np.random.default_rng(1).integers(97, 123, 200, np.uint8).tobytes() + b" " + PLAIN.encode(), mtime=0)).decode().strip()
    for run in (lines, packed, packed.replace("\n", "\r\n")):
        assert "\n" in run and found(f"see\n{run}\n\nok")[1] == [run]


def test_escapes_escaped_many_times():
    assert found("token%25252525253Dabcdefgh ok") == ([], ["token%25252525253Dabcdefgh"])
    began = time.process_time()
    find_secrets("%" + "25" * 500_000)
    assert time.process_time() - began < 20


def test_secret_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (None, "token=abcdef", 0), (1, "", 0)], "doc_id long, text string, spans int")
    rows = sorted(map(tuple, scan_documents(docs).collect()), key=str)
    nothing = hashlib.sha256(b"").hexdigest()
    assert rows == sorted([(1, 0, 0, 0, nothing, "")] * 2 + [
        (None, 1, 0, 0, hashlib.sha256(b"assign:0:12").hexdigest(), "assign:0:12")], key=str)


def test_repeated_passages_go_but_for_the_first(spark):
    rng = np.random.default_rng(0)
    prose = lambda n: " ".join(rng.choice([f"word{i}" for i in range(9000)], n))
    sentences = ". ".join(prose(8) for _ in range(9)) + ". "
    unbroken = prose(400) + " "
    own = [prose(30) + ". " for _ in range(6)]
    rows = [(3, own[0] + sentences + own[1]), (1, "First. " + sentences + own[2]), (2, own[3] + unbroken + own[4]),
            (5, own[5] + "\n" + unbroken), (6, None), (7, "Yes. No. Yes. No. Yes. No."), (None, sentences)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, n_lines int, position string")
    kept = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    before = dict(rows)
    assert all(kept[i].text == before[i] and kept[i].n_removed == 0 for i in (1, 2, 6, 7, None))
    assert kept[3].text == own[0] + own[1] and kept[3].n_removed == 9
    assert kept[5].text.startswith(own[5]) and len(kept[5].text.split()) < 30 + 60
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_of_a_menu_go(spark):
    menu = "Home\nAbout us\nContact\nLog in\n"
    rows = [(1, menu + "One text."), (2, menu + "Another text."), (3, "A third text.\n" + menu.strip()), (4, "Yes. No. Yes. No. Yes. No.\n")]
    kept = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: (rows[0][1], 0), 2: ("Another text.", 4), 3: ("A third text.\n", 4), 4: (rows[3][1], 0)}


def test_passages_of_fifty_words_go_whatever_their_sentences(spark):
    rng = np.random.default_rng(1)
    words = lambda n: [f"word{i}" for i in rng.integers(0, 9000, n)]
    for length in (1, 5, 12, 17, 26, 60):
        passages = [" ".join(w + "." * (i % length == length - 1) for i, w in enumerate(words(55))) for _ in range(20)]
        rows = [(2 * i + j, " ".join((*words(40), p, *words(40)))) for i, p in enumerate(passages) for j in (0, 1)]
        cut = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0").collect()
        assert all(r.doc_id % 2 for r in cut) and len(cut) >= 19
        assert all(len(r.text.split()) >= 80 for r in cut)


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/a?x", "https://a.example.com/en/", "http://x.com", "http://x.com/#/", None, "x.com/en/",
            "http://notexample.com/en/", "http://a.net/es/x/://b", "ftp://net/fr/", "http://a.net/de/", "http://x.com/", "http://x.com/"]
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(
        [(i, u, "k") for i, u in enumerate(urls)], "page_id long, url string, rule string")).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
        ("x.com", "", None, "allow"), ("x.com", "/", "com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("notexample.com", "/en/", "com/", "allow"), ("a.net", "/es/x/://b", "net/es/", "block"), ("net", "/fr/", "net/fr/", "block"),
        ("a.net", "/de/", None, "allow"), ("x.com", "/", "com/", "allow"), ("x.com", "/", "com/", "allow")]


def test_random_url_rules_match_trying_each(spark):
    rng = np.random.default_rng(8)
    pick = lambda n: [str(x) for x in rng.choice(["com", "a", "v1", "2", "net"], n)]
    rules = {(".".join(pick(rng.integers(1, 3))), "/" + "".join(rng.choice(["a/", "v1.2/", "v1", "."]) for _ in range(rng.integers(0, 3)))) for _ in range(12)}
    rules = [(h, p, ["allow", "block"][i % 2]) for i, (h, p) in enumerate(sorted(rules))]
    urls = [f"http://{'.'.join(pick(rng.integers(1, 4)))}/{'/'.join(rng.choice(['a', 'v1.2', 'v1', '.'], 2))}/" for _ in range(300)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, "none").collect()
    for r in found:
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "none"))
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def brute_contamination(text, items, size):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, names = split(text), set(), set()
    for name, item in items:
        there = split(item)
        for i in range(max(len(there) - size + 1, 1) if there else 0):
            window = there[i : i + size]
            for j in range(len(own) - len(window) + 1):
                if own[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    names.add(str(name))
    return len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


def test_contamination_matches_comparing_every_window(spark):
    rng = np.random.default_rng(1)
    prose = lambda n: " ".join(rng.choice(["the", "of", "Été", "été", "is", "x1", "Is", "cat", "dog", "é"], n))
    greek = "ΟΔΟΣ.ΑΒΓ one two three four five six seven eight nine ten"
    items = [(12, greek), *[(i, prose(n)) for i, n in enumerate((3, 10, 14, 40, 12, 11))]] + [(10, None), (11, " ."), (None, "the of"), (2, "cat dog")]
    texts = [greek, None, "", "...", items[1][1], items[3][1].upper(), items[3][1], *(
        f"{prose(40)}, {items[rng.integers(6)][1].replace(' ', '-')}! {prose(n)}" for n in range(60))]
    docs = [(None if i == 7 else i, t, 0) for i, t in enumerate(texts)]
    found = contamination(spark.createDataFrame(docs, "doc_id long, text string, window int"),
                          spark.createDataFrame(items, "item_id long, text string")).collect()
    known = [i for i in items if i[0] is not None]
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: brute_contamination(t, known, 10) for i, t, _ in docs}
