"""Secrets against the same patterns in Python's own engine."""

from __future__ import annotations

import hashlib
import random
import re
import time

from loanlens.llm import secrets

# All credentials here are made up for the tests.
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, source string")


def test_spans_equal_a_plain_search(spark):
    r = random.Random(2)
    parts = ["password", "Secret", "api_key", "APIKEY", '"', ": ", "=", " ", "é", "AKIA", "ABCDEFGHIJKLMN", "0123456789abcdef", "f", "Zz9_", "\n", "."]
    texts = ["".join(r.choices(parts, k=r.randrange(400))) for _ in range(150)] + [None, ""]
    found = secrets.find_secrets(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [(s.start, s.rank, s.end) for s in row.spans if s.rank < 3] == plain_spans(texts[row.doc_id])


def test_report_columns(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}
    rows = secrets.secret_report(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        listed = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_very_many_matches(spark):
    values = [f"{i:020x}" for i in range(100_000)]
    docs = documents(spark, [" ".join(values)])
    started = time.time()
    assert len(secrets.find_secrets(docs).first().spans) == len(values)
    assert secrets.mask_secrets(docs).first().text == " ".join([secrets.MASK] * len(values))
    assert time.time() - started < 120


def test_written_table_holds_no_credential(spark):
    scanned = secrets.scan(documents(spark, ["password = hunter2hunter2", "token: AbCdEfGh12345678901234"]))
    held = " ".join(map(str, scanned.collect()))
    assert "hunter2" not in held and "AbCdEf" not in held and hashlib.sha256(b"hunter2hunter2").hexdigest() in held
