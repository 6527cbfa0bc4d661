"""License notices amid other text, on texts made up for the tests."""

import random

from cellar.llm import licenses


def test_notices_are_found_whatever_stands_beside_them(spark):
    rng = random.Random(4)
    notices = [licenses.LICENSE_NOTICES[n] for n in ("Apache-2.0", "MIT")]

    def other(n):
        return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))

    rows = [(i, f"{other(6 + i // 2 % 2)} {notices[i % 2]} {other(6)}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.license_notices(spark)).collect()
    assert sorted((r.doc_id, r.license, r.containment) for r in found) == [
        (i, ("Apache-2.0", "MIT")[i % 2], 1.0) for i in range(6000)]
