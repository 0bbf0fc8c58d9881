"""Test detection of added and removed records between versions of an export."""

import random
from collections import Counter

from slotlens.jobs.changes import compare_exports
from slotlens.sources.intake import HEADER_LINE
from tests.builders import collect_multiset, inbox, rows


def test_diff_compares_record_counts_and_skips_rejected_files(spark):
    changes = compare_exports(
        inbox(
            spark,
            (
                1,
                "a.csv",
                [
                    HEADER_LINE,
                    "A,b,c,,80,",
                    "B,b,c,,-0,d",
                    "B,b,c,,0,d",
                    "gone,b,c,,1,d",
                ],
            ),
            (2, "a.csv", ["a header that is wrong on purpose", "A,b,c,,80,"]),
            (
                3,
                "a.csv",
                [
                    HEADER_LINE,
                    *["B,b,c,,0.0,d"] * 3,
                    '"A","b",c,"",80.0,""',
                    "damaged for the test",
                ],
            ),
            (4, "b.csv", [HEADER_LINE]),
            (5, "b.csv", [HEADER_LINE]),
            (6, "once.csv", [HEADER_LINE, "A,b,c,,80,"]),
        )
    )
    actual = rows(
        changes.records,
        "file_id",
        "previous_file_id",
        "service_center",
        "old_n",
        "new_n",
    )
    assert sorted(actual) == [(3, 1, "B", 2, 3), (3, 1, "gone", 1, 0)]
    assert sorted(rows(changes.comparisons)) == [
        ("a.csv", 3, 1, 1, 1, 3),
        ("b.csv", 5, 4, 0, 0, 0),
    ]
    assert rows(changes.intake.refused_files, "file_id") == [(2,)]
    assert +Counter(changes.intake.lines_by_verdict) == {
        "header": 5,
        "good": 9,
        "bad_header": 2,
        "bad_shape": 1,
    }


def test_consecutive_version_diffs_match_multiset_differences(spark):
    rng = random.Random(0)
    record_counts = [
        Counter(rng.choices("ABCDEFG", k=rng.randrange(12))) for _ in range(9)
    ]
    versions = [
        (
            i,
            "a.csv",
            [
                HEADER_LINE,
                *(f"{center},,,,," for center in record_counts[i].elements()),
            ],
        )
        for i in range(9)
    ]
    counts = (
        (i, center, record_counts[i - 1][center], record_counts[i][center])
        for i in range(1, 9)
        for center in "ABCDEFG"
    )
    diff_df = compare_exports(inbox(spark, *versions)).records
    assert collect_multiset(
        diff_df, "file_id", "service_center", "old_n", "new_n"
    ) == Counter(c for c in counts if c[2] != c[3])
