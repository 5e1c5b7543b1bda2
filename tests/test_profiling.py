from millrace.operators.profiling import profile_columns
from tests.helpers import assert_same_rows, create_df


def test_profile_columns_returns_exact_counts_including_empty_tables(spark):
    rows = [
        ("a", 2**53, 0.0),
        ("A", 2**53 + 1, -0.0),
        ("a", None, -1.0),
        (None, None, None),
    ]
    populated_df = create_df(spark, "Name string, id bigint, value double", rows)
    empty_df = create_df(spark, "n int", [])
    assert_same_rows(
        profile_columns({"full": populated_df, "empty": empty_df}),
        [
            ("full", "Name", 1, 4, 3, 2, None),
            ("full", "id", 2, 4, 2, 2, 2.0**53),
            ("full", "value", 3, 4, 3, 2, 0.0),
            ("empty", "n", 1, 0, 0, 0, None),
        ],
    )
