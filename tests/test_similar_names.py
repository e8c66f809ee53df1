"""Names within two edits of each other, against a comparison of all pairs; all names are made up."""

import random
from itertools import combinations

from starforge.plans.similar_names import near_duplicate_names, near_duplicate_names_of


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_small_error_is_found(spark):
    draw = random.Random(4)
    names = {" ".join("".join(draw.choice("abé ") for _ in range(draw.randrange(9))).split()) for _ in range(150)}
    for name in ["pixelport harbour", "bytebarn élan"]:
        for _ in range(12):
            at, cut = draw.randrange(len(name)), draw.randrange(3)
            names.add(" ".join((name[:at] + draw.choice(["", "x", "é"]) + name[at + cut:]).split()))
    rows = [(f"S{i}", name, None, "One Vendor") for i, name in enumerate(sorted(names))] + [("S0", None, "V1", "one  vendor"), (None, "PIXELPORT HARBOUR ", "V2", "One Vendors")]
    found = near_duplicate_names_of(spark.createDataFrame(rows, "Store_ID string, StoreName string, Vendor_ID string, VendorName string")).collect()
    got = {(r["name_a"], r["name_b"]): r["distance"] for r in found if r["kind"] == "store"}
    every = {pair: edits(*pair) for pair in combinations(sorted(names), 2)}
    assert got == {pair: n for pair, n in every.items() if n <= 2}
    vendors = [tuple(r) for r in found if r["kind"] == "vendor"]
    assert vendors == [("vendor", "one vendor", "one vendors", 1, ["V1"], ["V2"], len(names) + 1, 1)]


def test_pairs_in_bronze(spark, odd):
    found = near_duplicate_names(spark, odd).collect()
    assert found and all(0 < r["distance"] == edits(r["name_a"], r["name_b"]) <= 2 for r in found)
