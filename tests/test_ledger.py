import random
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from pitwall.operators.history import (
    WHOLE_GROUP,
    WindowOrdering,
    add_history,
    preceding_rows,
    trailing_rows,
)
from pitwall.operators.hot_groups import NO_HOT_GROUPS, find_hot_groups
from pitwall.operators.ledger import (
    FIRST_PERIOD_COL,
    PERIOD_COL,
    IncrementalWindowState,
)
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.storage import stage
from tests.support import assert_same_rows, force_skew_handling

BY_DAY = WindowOrdering(("owner",), ("day", "id"))
BY_TURN = WindowOrdering(("owner",), ("turn",))
PERIODS = {"day": "month", "turn": "stint"}
MEASURES = {
    "total": BY_DAY.sum("value", preceding_rows()).or_else(-1),
    "mean": BY_TURN.mean("value", trailing_rows()).at_least(3).among("is_marked"),
    "visits": WindowOrdering(("owner", "place"), ("turn",)).count(
        "value", preceding_rows()
    ),
    "record": WindowOrdering(("owner", "place"), ("day", "id"))
    .max("value", preceding_rows())
    .among("is_marked"),
    "form": BY_DAY.mean("value", preceding_rows(4)),
    "last_marked": BY_TURN.sum("value", preceding_rows(9)).among("is_marked"),
    "this_month": WindowOrdering(("owner", "month"), ("day", "id")).min(
        "value", preceding_rows()
    ),
}


@pytest.mark.parametrize("split", [False, True], ids=["plain", "hot"])
def test_incremental_windows_match_full_recompute(spark, split):
    rng = random.Random(4)
    data = [
        (
            n,
            max(rng.randint(-9, 6), 2),
            rng.randint(0, 2),
            max(n + rng.randint(-99, 99), 0) // 9,
            n,
            value,
            n % 3 == 0,
        )
        for n in range(1_200)
        for value in [rng.choice([None, *range(9)])]
    ]
    df = create_small_dataframe(
        spark,
        data,
        "id int, owner int, place int, day int, turn int, value int, is_marked boolean",
    )
    df = stage(
        df.selectExpr(
            "*",
            "day div 30 AS month",
            "turn div 250 AS stint",
            f"5 - owner {FIRST_PERIOD_COL}",
        ),
        "rows",
    )
    state = IncrementalWindowState(MEASURES, PERIODS)
    first_period = F.col(FIRST_PERIOD_COL)
    is_recent = F.greatest("month", "stint") >= first_period
    recomputed_cols = [
        F.when(F.col(state.period_of(name)) >= first_period, F.col(name)).alias(name)
        for name in MEASURES
    ]

    with force_skew_handling(spark, 200) if split else nullcontext():
        hot_groups = find_hot_groups(df, ["owner"])
        summaries_df = stage(state.summarise(df, hot_groups), "summaries")
        resumed_df = state.resume(
            summaries_df.filter(f"{PERIOD_COL} < 5 - owner"),
            df.filter(is_recent),
            hot_groups,
        )
        expected_df = add_history(df, MEASURES, NO_HOT_GROUPS).filter(is_recent)
        assert_same_rows(
            resumed_df.select("id", *recomputed_cols),
            expected_df.select("id", *recomputed_cols),
        )
    assert bool(hot_groups) == split
    assert (
        max(
            row["count"]
            for row in summaries_df.groupBy("owner", PERIOD_COL).count().collect()
        )
        <= 3 + 4 + 9
    )


def test_rejects_window_frames_with_following_rows():
    with pytest.raises(ValueError, match="earlier rows"):
        IncrementalWindowState({"all": BY_DAY.sum("value", WHOLE_GROUP)}, PERIODS)
