"""Watchlists: subscribe requests, the current watchlist and trade filtering.

A watchlist setting is one comma-separated text.  Entries are kept exactly
as written: no trimming, no case change, and empty or repeated entries stay,
because that is what the feed client sends to the server.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def watchlist_entries(settings: DataFrame) -> DataFrame:
    """One row per setting and entry: setting_id, pos (0-based), symbol.

    Splits at every comma, keeping empty entries (``"A,,B,"`` gives four);
    a null text gives no rows and an empty text one empty entry.
    """
    return settings.filter(F.col("symbols").isNotNull()).select(
        "setting_id",
        F.posexplode(F.split(F.col("symbols"), ",", -1)).alias("pos", "symbol"),
    )


def subscribe_requests(settings: DataFrame) -> DataFrame:
    """Each entry with its JSON subscribe request ``{"type":"subscribe","symbol":...}``."""
    request = F.to_json(F.struct(F.lit("subscribe").alias("type"), F.col("symbol").alias("symbol")))
    return watchlist_entries(settings).withColumn("request", request)


def current_setting(settings: DataFrame) -> DataFrame:
    """The latest saved setting with a non-empty text (ties: largest setting_id).

    One row at most: a global ``max`` over (updated_at, setting_id), which
    aggregates partially in every task.
    """
    usable = settings.filter(F.col("symbols").isNotNull() & (F.col("symbols") != ""))
    best = usable.agg(F.max(F.struct("updated_at", "setting_id", "symbols")).alias("_best"))
    return best.select("_best.*").filter(F.col("setting_id").isNotNull())


def current_watchlist(settings: DataFrame) -> DataFrame:
    """Distinct entries of the current watchlist, one ``symbol`` column."""
    return watchlist_entries(current_setting(settings)).select("symbol").distinct()


def watchlist_filter(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Trades whose ``s`` equals a watchlist entry exactly; each trade at most once.

    The watchlist is one setting's entries, which Spark broadcasts once it has
    measured them.  Null ``s`` never matches.
    """
    return trades.join(watchlist, trades["s"] == watchlist["symbol"], "left_semi")


def watchlist_coverage(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Records per current watchlist entry, 0 for entries with none.

    Trades are counted per symbol first (a partial aggregation, so a busy
    symbol costs one row per task), then joined to the small entry list.
    """
    counts = trades.filter(F.col("s").isNotNull()).groupBy("s").agg(F.count(F.lit(1)).alias("records"))
    joined = watchlist.join(counts, watchlist["symbol"] == counts["s"], "left")
    return joined.select("symbol", F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"))


def watchlist_symbol_check(entries: DataFrame, listings: DataFrame) -> DataFrame:
    """Each entry checked against the listings, with a suggestion for near misses.

    ``listed``: the entry equals a listed symbol exactly.  ``suggestion``:
    for unlisted entries, the listed symbol equal to the trimmed, upper-cased
    entry, if any.
    """
    symbols = listings.select(F.col("symbol").alias("_listed")).distinct()
    exact = entries.join(symbols, entries["symbol"] == symbols["_listed"], "left").withColumn(
        "listed", F.col("_listed").isNotNull()
    )
    normalized = exact.withColumn("_norm", F.upper(F.regexp_replace(F.col("symbol"), r"^\s+|\s+$", "")))
    sugg = symbols.select(F.col("_listed").alias("suggestion"))
    out = normalized.join(sugg, (normalized["_norm"] == sugg["suggestion"]) & ~normalized["listed"], "left")
    return out.select("setting_id", "pos", "symbol", "listed", "suggestion")


def one_deletion(text: Column) -> Column:
    """The text itself and what is left of it without each of its characters."""
    positions = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(positions, lambda at: F.concat(text.substr(F.lit(1), at - 1), text.substr(at + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def symbol_near_misses(settings: DataFrame, trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Unlisted symbols of watchlists and trades beside each listed symbol that is one edit away.

    Texts one insertion, removal or replacement apart have a text in common
    that each of them is or becomes by leaving out one character. The join is
    on those texts, among symbols of similar length, so it never compares all
    pairs. ``entries`` and ``records`` count the symbol in both sources.
    """
    entries = watchlist_entries(settings).groupBy("symbol").agg(F.count("*").alias("entries"), F.lit(0).cast("long").alias("records"))
    records = trades.where("s is not null").groupBy(F.col("s").alias("symbol")).agg(
        F.lit(0).cast("long").alias("entries"), F.count("*").alias("records")
    )
    used = entries.unionByName(records).where("symbol <> ''").groupBy("symbol").agg(
        F.sum("entries").alias("entries"), F.sum("records").alias("records")
    )
    listed = listings.select("symbol").distinct()
    lengths = listed.select(F.explode(F.array(*[F.length("symbol") + more for more in (-1, 0, 1)])).alias("_length")).distinct()
    unlisted = used.join(listed, "symbol", "left_anti").join(lengths, F.length("symbol") == F.col("_length"), "left_semi")
    asked = unlisted.select("symbol", "entries", "records", F.explode(one_deletion(F.col("symbol"))).alias("_part"))
    known = listed.select(F.col("symbol").alias("suggestion"), F.explode(one_deletion(F.col("symbol"))).alias("_part"))
    near = asked.join(known, "_part").where(F.levenshtein("symbol", "suggestion") == 1)
    return near.select("symbol", "suggestion", "entries", "records").distinct()
