"""Physical plans: pruned scans, pushed filters, no Python evaluation, broadcast lookups."""

import contextlib
import io

from adlens.plans import profiles


def plan_of(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_tagging_runs_without_python_and_broadcasts_side_tables(spark, data_dir):
    df = profiles.user_tag_weights(spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_only_keywords_meet_the_stop_words(spark, data_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        profiles.event_tags(spark, f"{data_dir}/sf0.001").explain()
    others, keywords = out.getvalue().split("LeftAnti")
    assert "keywords#" in keywords and "adspacetype" not in keywords
    assert "adspacetype" in others and "keywords#" not in others.split("Union")[1].split("+- Project [user_id")[0]
