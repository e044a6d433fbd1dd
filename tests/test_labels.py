"""Spellings of one label meet; nothing else does."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from mizan.plans import labels
from mizan.sources.exports import EXPORT_TABLES, read_table

SPACES = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def clean(value):
    value = "".join(" " if c in SPACES else c for c in unicodedata.normalize("NFC", value))
    return " ".join(part for part in value.split(" ") if part)


def by_hand(counts):
    groups = defaultdict(Counter)
    for (role, value), n in counts.items():
        groups[role, clean(value).lower()][clean(value)] += n
    best = {k: min(forms, key=lambda f: (-forms[f], f.encode())) for k, forms in groups.items()}
    return {(role, value, n, best[role, clean(value).lower()]) for (role, value), n in counts.items()}


def test_odd_spellings(spark):
    # Made-up labels: case, every kind of space, accents composed and not, ties, empty values and long ones.
    values = ["Caf\u00e9", "Cafe\u0301", "CAF\u00c9 ", "cafe", "", " ", "\u3000", "a\x1fb", "a b", "A\xa0 b", "Straße", "STRASSE", "\u0130", "tie", "TIE",
              "x" * 5000, "X" * 5000, "شحن", " شحن", *[f"a{c}b" for c in SPACES]]
    counts = {("region", v): 1 + i % 3 for i, v in enumerate(values)} | {("product", "CAFE"): 9, ("product", "cafe"): 9}
    df = spark.createDataFrame([(*k, n) for k, n in counts.items()], "role string, value string, rows bigint")
    got = {tuple(r) for r in labels.unify_labels(df).collect()}
    assert got == by_hand(counts)
    label_of = {(role, value): label for role, value, _, label in got}
    assert all(label_of.get((role, label), label) == label for role, _, _, label in got)
    assert labels.unify_labels(df.limit(0)).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_lines_of_all_exports(spark, data_root, scratch, dataset):
    tables = f"{data_root}/{dataset}"
    got = {tuple(r) for r in labels.standardize_labels(spark, tables, out_dir=scratch).collect()}
    label_of = {(role, value): label for role, value, _, label in got}
    counts = Counter()
    for table in EXPORT_TABLES:
        raw = read_table(spark, tables, table)
        headers = labels._label_headers(raw)
        lines = [r.asDict() for r in raw.collect()]
        counts.update((role, r[h]) for r in lines for role, h in headers.items() if r[h] is not None)
        written = spark.read.parquet(f"{scratch}/*/{table}").collect()
        expected = Counter(
            repr([label_of.get((next((k for k, h in headers.items() if h == c), None), v), v) for c, v in r.items()]
                 + [r[h] for h in headers.values()]) for r in lines)
        assert Counter(repr(list(r)) for r in written) == expected
    assert got == by_hand(counts)
