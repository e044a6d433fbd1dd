"""The filter audit against counting every order document by document."""

from collections import Counter
from itertools import permutations

from mizan.llm.filter_audit import audit_filters, document_failures

DOCS = "doc_id bigint, text string, source string, good string"
LABELS = "doc_id bigint, quality int, toxic int"


def failures(rows):
    for doc_id, text, _, _ in rows:
        text = text or ""
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        yield {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
               "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
               "E": any(other < doc_id and (t or "") == text for other, t, _, _ in rows)}


def test_audit_matches_brute_force(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long, long + " $", "Ab é\n", None, "", "x " * 300, "x " * 300, long.upper(), long + " other", "#" + long, long]
    rows = [(i, text, ("web", "books", None, "")[i % 4], "clash") for i, text in enumerate(texts)]
    labels = [(0, 1, 0), (1, 1, 1), (2, None, 1), (5, 1, None), (6, 0, 1), (99, 1, 1)]
    found = audit_filters(document_failures(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))).collect()

    quality, toxic = ({row[0] for row in labels if row[i] == 1} for i in (1, 2))
    expected, credit = {}, Counter()
    for part in ("web", "books", ""):
        docs = [(row[0], fails) for row, fails in zip(rows, failures(rows)) if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                removed = [i for i, fails in left if fails[name]]
                failing = sum(fails[name] for _, fails in docs)
                left = [(i, fails) for i, fails in left if not fails[name]]
                alone = sum(fails[name] and sum(fails.values()) == 1 for _, fails in docs)
                expected[part, "".join(order), step] = (len(left), len(removed), failing - len(removed), alone,
                                                        len(quality.intersection(removed)), len(toxic.intersection(removed)))
                credit[part, name] += len(removed)
    assert {tuple(row[:3]): tuple(row[3:9]) for row in found} == expected
    assert all(row.shapley == credit[row.part, row.filter_order[row.step - 1]] for row in found)
    assert len(found) == 3 * 600


def test_counts_beyond_32_bits_and_empty_tables(spark):
    many = 3_000_000_000
    row = audit_filters(spark.createDataFrame([("p", 3, many, many, 0)] * 2, "part string, failed int, documents long, good long, toxic long"))
    first = row.where("filter_order = 'BACDE' and step = 1").first()
    assert (first.removed, first.good_lost, first.toxic_lost, first.kept) == (2 * many, 2 * many, 0, 0)
    assert audit_filters(document_failures(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))).count() == 0
