"""Secret spans against a plain scan.  All credentials are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

from menulytics.llm import secrets
from menulytics.llm.queries import secrets_in_documents
from menulytics.llm.secrets import KINDS, known_spans, randomness, secret_spans

NAMES = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in name) for name in ("password", "passwd", "secret", "token")) + "|[Aa][Pp][Ii]_?[Kk][Ee][Yy]"


def plain(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(rf"""({NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_known_and_random_spans(spark):
    draw = random.Random(6)
    token = lambda n, a="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789": "".join(draw.choice(a) for _ in range(n))
    texts = {1: f'é😀 Password = "{token(14)}" x', 2: f"secret = token: {token(20)}", 3: "api-key: short; APIKEY:elevenchars", 4: f"AKIA{token(14, 'ABC123')} AKIA123",
             5: f"a {token(40, '0123456789abcdef')} b", 6: None, 7: "", 8: "paſſword=abcdefghijklmn toKen:abcdefghijklmnop", 9: f"\n{token(44)}\n", 10: "section-1-of-the-long-list-of-names-and-the-like-1"}
    texts |= {100 + i: f"see page-{i}-of-the-annual-report-of-the-restaurant-{i} there" for i in range(60)}
    rows = {r.doc_id: r for r in secret_spans(spark.createDataFrame([(i, t, "k") for i, t in texts.items()], "doc_id long, text string, known string")).collect()}
    assert {i: [tuple(x) for x in r.known] for i, r in rows.items()} == {i: plain(t or "") for i, t in texts.items()}
    added = {i for i, r in rows.items() if any(KINDS[x.kind] == "random" for x in r.spans)}
    assert added == {2, 9}
    assert secret_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_keys_of_letters_and_of_capitals_with_digits_look_random():
    draw = random.Random(2)
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    for alphabet in (upper, lower, upper + lower, upper + digits):
        values = [randomness("".join(draw.choice(alphabet) for _ in range(32))) for _ in range(200)]
        assert sum(p is not None and p > 0.01 for p in values) >= 190


def test_texts_of_many_hashes_take_time_in_proportion():
    hashes = " ".join(hashlib.sha256(b"%d" % i).hexdigest() for i in range(16_000)) + " ABCDEFGHIJ-KLMNOPQRSTUV"
    start = time.process_time()
    known = known_spans(hashes)
    assert len(known) == 16_000 and [x[:2] for x in secrets.tested_strings(hashes, known)] == [(len(hashes) - 23, len(hashes))]
    assert time.process_time() - start < 5


def test_query_on_sample_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for r in secrets_in_documents(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").collect():
        known = plain(r.text or "")
        text = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in known)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == i for _, k, _ in known) for i in range(3))
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
