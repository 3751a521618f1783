"""The filter audit against filters applied one after the other."""

from __future__ import annotations

import re
from itertools import permutations

from loanlens.llm.filter_audit import FILTERS, audit_orders, failure_cells, filter_interaction_report

DOCUMENTS = "doc_id long, text string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def plain_audit(docs, labels):
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    first = {}
    for i, text, *_ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    failed = []
    for i, text, source, *_ in docs:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i,
        }
        failed.append((source or "", {f for f in FILTERS if fails[f]}, *marks.get(i, (False, False))))
    rows, shapley = {}, {}
    for part in {f[0] for f in failed}:
        own = [f[1:] for f in failed if f[0] == part]
        for order in map("".join, permutations(FILTERS)):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                all_failing = sum(letter in d[0] for d in own)
                rows[part, order, step] = [len(left), len(gone), all_failing - len(gone), sum(d[0] == {letter} for d in own), sum(d[1] for d in gone), sum(d[2] for d in gone)]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def as_dict(df):
    return {(r[0], r[1], r[2]): tuple(r[3:]) for r in df.collect()}


def test_matches_filtering_one_by_one(spark):
    long = " ".join(f"word{i}" for i in range(60))
    docs = [
        (5, long, "a", 0),
        (3, long, "b", 0),
        (9, long, None, 0),
        (1, None, "a", 0),
        (2, "", "b", 0),
        (4, "same " * 80, "a", 0),
        (6, "SHOUTED $ " * 30, "a", 0),
        (7, long + " #", "", 0),
        (8, "ÄÖÜ x " * 2, "a", 0),
    ]
    labels = [(5, 1, 0), (4, 0, 1), (6, None, 1), (99, 1, 1), (3, 1, None)]
    got = audit_orders(failure_cells(spark.createDataFrame(docs, DOCUMENTS), spark.createDataFrame(labels, LABELS)))
    assert as_dict(got) == plain_audit(docs, labels)


def test_no_documents(spark):
    assert audit_orders(failure_cells(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS))).count() == 0


def test_report_over_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    report = filter_interaction_report(spark, odd_dir)
    assert report.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert as_dict(report) == plain_audit(docs, labels)
