"""Operators without exact SQL, or with a distributed algorithm, against brute force."""

import datetime as dt
import random

import oracle
from pyspark.sql import functions as F

from tradebook import jobs
from tradebook.operators import audit, enrich, ingest, reports
from tradebook.operators.ordering import global_positions
from tradebook.schema import KEPT_COLUMNS, RAW_COLUMNS
from tradebook.sources.tables import read_landed


def test_late_exports_blocks_match_pairwise_count(spark, data_root):
    exports, _ = read_landed(spark, f"{data_root}/sf0.1")
    con = oracle.connect(f"{data_root}/sf0.1")
    for block in (7, 40, 1000):
        oracle.assert_matches_sql(audit.late_exports(exports, block_rows=block), con, audit.LATE_EXPORTS_SQL)


def test_late_exports_with_ties_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(300):
        a = base + dt.timedelta(hours=rnd.randint(0, 40))  # many ties in export time
        lag = rnd.choice([0, 1, 2, 5, 30, 200])
        rows.append((i, a, a + dt.timedelta(hours=lag)))
    df = spark.createDataFrame(rows, "export_id long, exported_at timestamp_ntz, landed_at timestamp_ntz")
    expected = {}
    for i, a, l in rows:
        n = sum(1 for _, a2, l2 in rows if a2 > a and l2 < l)
        if n:
            expected[i] = n
    for block in (13, 100_000):
        got = {r.export_id: r.overtaken_by for r in audit.late_exports(df, block_rows=block).collect()}
        assert got == expected


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000).repartition(13)
    rows = global_positions(df, [F.col("k").desc()], "pos", partitions=9).collect()
    assert sorted(r.pos for r in rows) == list(range(5000))
    assert all(r.pos == 4999 - r.k for r in rows)


def test_risk_reward_quantiles_within_rank_tolerance(spark, odd):
    enriched = jobs.enriched_journal(spark, odd)
    closed = enrich.closed(enriched).where(F.col("risk_reward_ratio").isNotNull())
    values = closed.select("cap_group", "risk_reward_ratio").toPandas()
    for r in reports.risk_reward_quantiles(enriched).collect():
        group = values[values["cap_group"].isna()] if r.cap_group is None else values[values["cap_group"] == r.cap_group]
        ratios = sorted(group["risk_reward_ratio"])
        assert r.trades == len(ratios)
        slack = max(1, 0.01 * len(ratios))
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in ratios
            ranks = [i + 1 for i, x in enumerate(ratios) if x == v]
            assert min(abs(k - q * len(ratios)) for k in ranks) <= slack


def test_approx_distinct_tickers_within_tolerance(spark, odd):
    journal = jobs.typed_journal(spark, odd)
    exact = {r.entry_month: (r.trades, r.tickers) for r in journal.groupBy(
        F.date_format("entry_date", "yyyy-MM").alias("entry_month")).agg(
        F.count("*").alias("trades"), F.count_distinct("ticker").alias("tickers")).collect()}
    got = reports.approx_distinct_tickers_monthly(journal).collect()
    assert len(got) == len(exact)
    for r in got:
        trades, tickers = exact[r.entry_month]
        assert r.trades == trades
        assert abs(r.tickers_approx - tickers) <= max(2, 0.05 * tickers)


def test_cell_profile_matches_a_row_by_row_count(spark, odd):
    scanned = jobs.sheet_scan(spark, odd)
    bound = ingest.bind_columns(scanned).toPandas().sort_values(["export_id", "row_index"]).reset_index(drop=True)
    typed = ingest.typed_rows(scanned).toPandas().sort_values(["export_id", "row_index"]).reset_index(drop=True)
    profile = {r.cell_position: r for r in ingest.cell_profile(scanned).collect()}
    assert sorted(profile) == list(range(1, 36))
    for i, name in enumerate(RAW_COLUMNS):
        p = profile[i + 1]
        col = bound[name]
        assert p.column_name == name and p.rows == len(bound)
        assert p.absent == int(col.isna().sum()) and p.blank == int((col == "").sum())
        if name in KEPT_COLUMNS and name not in ("ticker", "trello_trade_review", "setup_rating", "setup_chart"):
            untyped = int((col.notna() & (col != "") & typed[name].isna()).sum())
        else:
            untyped = 0
        assert p.untyped == untyped, name


def test_results_do_not_depend_on_partitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(oracle.rows_of(jobs.win_rate_cumulative(spark, odd)))
            results.append(oracle.rows_of(jobs.typed_journal(spark, odd)))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_sector_dimension_is_created_only_if_absent(spark, data_root, tmp_path):
    from tradebook.operators import sectors
    from tradebook.sources.tables import read_sector_listings

    path = str(tmp_path / "dim")
    first = sectors.sector_dim(read_sector_listings(spark, f"{data_root}/sf0.001/sector_listings.parquet"))
    stored = sectors.save_dim(first, path)
    assert stored.count() == first.count()
    bigger = sectors.sector_dim(read_sector_listings(spark, f"{data_root}/sf0.1/sector_listings.parquet"))
    assert sectors.save_dim(bigger, path).count() == first.count()
    ids = [r.stock_id for r in stored.orderBy("stock_id").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_key_violations_lists_each_broken_rule(spark):
    from tradebook.operators.sectors import key_violations

    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None), (3, "d")], "trade_id int, ticker string")
    got = sorted(((r.trade_id, r.ticker, r.reason) for r in key_violations(rows, "trade_id", ["ticker"]).collect()),
                 key=repr)
    assert got == sorted([(1, "a", "repeated_trade_id"), (1, "b", "repeated_trade_id"),
                          (None, "c", "null_trade_id"), (2, None, "null_ticker")], key=repr)


def test_sized_conf_scales_partitions_with_input():
    from tradebook.session import sized_conf

    assert sized_conf(8, 10 * 1024 * 1024)["spark.sql.shuffle.partitions"] == "16"
    assert sized_conf(8000, 100 * 1024 ** 4)["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (128 * 1024 ** 2))
