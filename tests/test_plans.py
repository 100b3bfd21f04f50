"""Guards on physical plans: the properties the queries were tuned for."""

import contextlib
import io

from tickflow.plans import analytics, decoding, quality


# The parse of every record; the parse into variants only runs for values that look mistyped.
TYPED_PARSE = "from_json(StructField(c,ArrayType"


def plan_text(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_flagship_reads_only_value_and_parses_once(spark, sf0001):
    df = decoding.symbol_summary(spark, sf0001)
    assert plan_text(df).count(TYPED_PARSE) == 1
    assert "ReadSchema: struct<value:binary>" in plan_text(df, "formatted")


def test_filters_on_decoded_fields_do_not_parse_again(spark, sf0001):
    for df in (
        decoding.symbol_summary_by_trade(spark, sf0001),
        analytics.last_trade_per_symbol(spark, sf0001),
        quality.timestamp_unit_check(spark, sf0001),
    ):
        assert plan_text(df).count(TYPED_PARSE) == 1


def test_small_listings_are_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in plan_text(analytics.trades_enriched(spark, sf0001))


def test_top_symbols_limit_before_the_shuffle(spark, sf0001):
    plan = plan_text(analytics.top_symbols_by_notional_daily(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_summary_pre_aggregates_by_symbol_and_tag(spark, sf0001):
    plan = plan_text(decoding.symbol_summary(spark, sf0001))
    assert "partial_sum" in plan and "partial_collect_list" in plan
