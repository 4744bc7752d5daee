"""The filter audit against brute force, on small documents made up here."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np

from edumart.llm import filter_audit

DOCS = "doc_id long, text string, lang string, n long"


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        f for f, fails in zip("ABCD", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text),
        ], strict=True) if fails
    }


def expected_rows(docs, labels):
    smallest = {}
    for i, text, _ in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    parts = defaultdict(list)
    for i, text, lang in docs:
        copy = {"E"} if i is not None and i > smallest[text or ""] else set()
        parts[lang or ""].append((failed(text or "") | copy, labels.get(i, (0, 0))))
    out = set()
    for part, rows in parts.items():
        steps, credit = [], Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                credit[f] += len(gone)
                all_failing = [r for r in rows if f in r[0]]
                steps.append(("".join(order), step, len(left), len(gone), len(all_failing) - len(gone), sum(r[0] == {f} for r in rows),
                              sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone)))
        out |= {(part, *s, credit[s[0][s[1] - 1]]) for s in steps}
    return out


def test_every_order_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "ABC de", "x # y", "same " * 300, " ".join(f"w{i}" for i in range(250)), " ".join(f"W{i}" for i in range(250)),
             "é " + " ".join(f"w{i % 150}&" for i in range(400)), "b " * 100_000]
    docs = [(int(i), texts[rng.integers(0, len(texts))], [None, "", "en", "de"][rng.integers(0, 4)]) for i in rng.permutation(400)]
    docs += [docs[0], docs[1], docs[1], (None, "ABC de", "en"), (None, "only here", "fr")]
    labels = {i: (int(rng.integers(0, 2)), int(rng.integers(0, 2))) for i in range(0, 400, 3)}
    # The smallest ids come last, so that earlier entries have to be taken back.
    parts = sorted(docs, key=lambda d: -(d[0] or 0))
    for k in range(0, len(parts), 90):
        spark.createDataFrame([(*d, 0) for d in parts[k : k + 90]], DOCS).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    stream = spark.readStream.schema(DOCS).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "docs"))
    marks = spark.createDataFrame([(i, *m, "x") for i, m in labels.items()] + [(0, None, None, "x")], "doc_id long, quality int, toxic int, text string")
    counters = filter_audit.failure_counters(stream, marks, text_groups=3)
    rows = [tuple(r) for r in filter_audit.filter_orders(counters).collect()]
    assert set(rows) == expected_rows(docs, labels) and len(rows) == 600 * 4


def test_an_empty_table_has_no_part(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "docs"))
    stream = spark.readStream.schema(DOCS).parquet(str(tmp_path / "docs"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_orders(filter_audit.failure_counters(stream, labels)).count() == 0
