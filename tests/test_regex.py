import pytest
from pyspark.sql.functions import col, lit

from logsluice.functions import regex
from logsluice.sources.tables import create_literal_table
from tests.support.checks import collect_rows

# Maps each pattern to (capture group count, index of the group named "n").
EXPECTED_GROUPS_BY_PATTERN = {
    "": (0, None),
    r"(a)(?:b)(?=c)(?<!d)(?<n>e)": (2, 2),
    r"\((a)[(][^](][a[(]](?<n>b)\k<n>": (2, 2),
    r"\Q(?<n>(\E(a)\\(b)": (2, None),
    r"(a)\Q(": (1, None),
    "(?x) # (?<n>no)\n(?<n>(a)) # (": (2, 1),
    r"(a)|(?<N>b)\1": (2, None),
}


@pytest.mark.parametrize("pattern", EXPECTED_GROUPS_BY_PATTERN)
def test_detects_capture_groups_in_single_pattern(spark, pattern):
    assert (
        regex.group_count(pattern),
        regex.group_indexes(pattern).get("n"),
    ) == EXPECTED_GROUPS_BY_PATTERN[pattern]


def test_detects_capture_groups_in_pattern_column(spark):
    expected = {
        pattern: (count, index is not None)
        for pattern, (count, index) in EXPECTED_GROUPS_BY_PATTERN.items()
    }
    expected |= dict.fromkeys(["(", "a)(b", "(?<a_b>x)"], (None, False))
    pattern = col("pattern")
    result_df = create_literal_table(spark, zip(expected), "pattern string").select(
        pattern, regex.count_groups(pattern), regex.has_group_named(pattern, lit("n"))
    )
    assert {row[0]: tuple(row[1:]) for row in result_df.collect()} == expected


@pytest.mark.parametrize(
    ("pattern", "matching", "others"),
    [
        (r"ab?c", ["ac", "abc"], ["abcd", "xac", "ac\n"]),
        (r"ab|cd", ["ab", "cd"], ["abd"]),
        (r"(?i)ab", ["AB"], ["ABC", "OTHER"]),
        (r"a\Q.*", ["a.*"], ["ab"]),
        ("(?x)a b # comment", ["ab"], ["a b"]),
        (r"(.)\1", ["aa"], ["ab"]),
        (regex.literal("a.[b]$"), ["a.[b]$"], ["ax[b]$"]),
    ],
)
def test_full_match_requires_entire_string(spark, pattern, matching, others):
    text = col("text")
    texts_df = create_literal_table(spark, zip(matching + others), "text string")
    matches_any = regex.is_full_match_any(text, ["(never)", pattern, "other"])
    for condition in (regex.is_full_match(text, pattern), matches_any):
        assert [
            row["text"] for row in collect_rows(texts_df.filter(condition))
        ] == matching
