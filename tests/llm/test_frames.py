import re

import pytest

from tests.support import columns, collect_values
from tillstream.llm.frames import join_once, save


@pytest.mark.parametrize("keys", [[1, 2, 3], [1, 2, 2, 2, 3, 3]])
def test_join_once_returns_one_row_per_matched_key_without_shuffling_unique_keys(
    spark, capsys, keys
):
    df = columns(spark, key=keys, text=[f"text {key}" for key in keys])
    counts_df = save(
        df.filter("key < 3").groupBy("key").count().toDF("key", "n_rows"), "figures"
    )
    joined_df = join_once(df, counts_df, ["key"])
    assert collect_values(joined_df, "key", "text") == [(1, "text 1"), (2, "text 2")]

    joined_df.explain()
    first_branch = re.search(r"Union\n((?: +:.*\n)+)", capsys.readouterr().out)[1]
    assert re.search(r"n_rows#\w+ = 1", first_branch)
    assert "hashpartitioning" not in first_branch
