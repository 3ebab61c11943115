"""Streaming portfolio tables built from prices and broker imports."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from plumbline.functions.numeric import convert_to_usd, is_positive
from plumbline.operators.portfolio.actions import drifted_targets
from plumbline.operators.portfolio.imports import IMPORT_ORDER, build_import_reviews
from plumbline.operators.portfolio.marking import (
    get_last_two_closes,
    mark_to_market,
    build_portfolio_tiles,
)
from plumbline.operators.portfolio.policies import build_portfolio_book
from plumbline.operators.prices import PRICE_KEY
from plumbline.operators.relational import get_latest_per_key, union_all, filter_by_keys
from plumbline.session import reliable_checkpoint, run_concurrently, materialize
from plumbline.sinks.exports import export_table
from plumbline.sinks.merged import month_partition
from plumbline.sources.broker_imports import (
    get_accepted_positions,
    parse_broker_imports,
    get_rejected_records,
)
from plumbline.sources.warehouse import Warehouse
from plumbline.streaming.base import TableStream

_CLOSE_SCHEMA = "ticker string, trade_date date, usd_close double"
# Records the market date, input versions and batch number of the last full refresh.
_MARKING_FILE = "marking.json"
_HOLDERS_FILE = "holders.json"


class MarkedPortfoliosStream(TableStream):
    """Maintains each ticker's last two closes and a table of portfolios marked to market with them.

    A micro-batch revalues only portfolios holding a ticker whose last two closes changed, so a
    revision of older prices does not scan the holdings at all. A full refresh runs when the latest
    market date changes, or when one of the `inputs` may have changed.
    """

    source = "prices_snapshots"
    inputs = ("holdings",)
    schema: str

    def __init__(self, warehouse: Warehouse, output_dir: str):
        super().__init__(warehouse, output_dir)
        history_schema = f"{_CLOSE_SCHEMA}, vendor_batch_id string"
        self._history = self._table(
            "closes", history_schema, PRICE_KEY, month_partition("trade_date")
        )
        self._recent = self._table("recent_closes", f"{_CLOSE_SCHEMA}, rank bigint")
        self._current = self._journal("current", self.schema)

    @abstractmethod
    def summarize(self, marked_holdings: DataFrame) -> DataFrame:
        """Aggregate the output of `mark_to_market` into one output row per portfolio."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        usd_close = convert_to_usd("close_price").alias("usd_close")
        return stream.select(*PRICE_KEY, usd_close, "vendor_batch_id")

    def apply(self, batch: DataFrame) -> None:
        input_versions = [self._warehouse.version(name) for name in self.inputs]
        deduplicate = partial(
            get_latest_per_key, keys=PRICE_KEY, version=["vendor_batch_id"]
        )
        updated_partitions = self._history.upsert(batch, deduplicate)
        recent_closes = materialize(
            get_last_two_closes(self._candidate_closes(updated_partitions))
        )
        holdings = self._warehouse.table("holdings")
        market_date = str(recent_closes.agg(F.max("trade_date")).first()[0])
        fingerprint = [market_date, *input_versions]
        if None in fingerprint or fingerprint != self._folder.read_json(
            _MARKING_FILE
        ).get("basis"):
            all_summaries = self.summarize(mark_to_market(holdings, recent_closes))
            refresh_state = {
                "basis": fingerprint,
                "batch": self._current.append(all_summaries),
            }
            self._folder.write_json(_MARKING_FILE, refresh_state)
        else:
            affected_holdings = self._affected(
                holdings, input_versions[0], recent_closes
            )
            self._current.append(
                self.summarize(mark_to_market(affected_holdings, recent_closes))
            )
        # Write this last so that a replayed batch detects the same changes.
        self._recent.replace(recent_closes)

    def result(self) -> DataFrame:
        last_refresh_batch = self._folder.read_json(_MARKING_FILE).get("batch", 1)
        return self._current.latest(["portfolio_id"], last_refresh_batch)

    def _affected(
        self, holdings: DataFrame, version: str, recent_closes: DataFrame
    ) -> DataFrame:
        """Return all holdings of portfolios that hold a ticker whose last two closes changed."""
        combined = recent_closes.unionByName(self._recent.read())
        changed_closes = (
            combined.groupBy(*combined.columns).count().filter(col("count") == 1)
        )
        changed_symbols = changed_closes.select(col("ticker").alias("symbol"))
        if changed_symbols.isEmpty():
            return holdings.limit(0)
        holders = filter_by_keys(
            self._holders(holdings, version), changed_symbols, "symbol"
        )
        return filter_by_keys(holdings, holders, "portfolio_id")

    def _holders(self, holdings: DataFrame, version: str) -> DataFrame:
        """Return a sorted `(symbol, portfolio_id)` index, written once per holdings version."""
        pairs = holdings.select("symbol", "portfolio_id")
        if self._folder.read_json(_HOLDERS_FILE).get("version") != version:
            export_table(
                pairs.distinct().orderBy(*pairs.columns),
                self._root,
                "holders",
                "parquet",
            )
            self._folder.write_json(_HOLDERS_FILE, {"version": version})
        reader = self._warehouse.spark.read.schema(pairs.schema)
        return reader.parquet(self._folder.path("holders.parquet"))

    def _candidate_closes(self, updated_partitions: set[str]) -> DataFrame:
        """Return a set of valid closes guaranteed to include each ticker's last two.

        The updated month partitions plus the previous last two closes are enough, unless a revision
        invalidated one of those two. Only then is the full history scanned, for just those tickers.
        """
        is_valid = is_positive("usd_close")
        updated_closes = self._history.read(updated_partitions)
        previous_closes = self._recent.read()
        candidate_dfs = [
            updated_closes,
            previous_closes.join(updated_closes, PRICE_KEY, "left_anti"),
        ]
        invalidated = previous_closes.join(
            updated_closes.filter(~is_valid), PRICE_KEY, "left_semi"
        )
        if not invalidated.isEmpty():
            candidate_dfs = [
                df.join(invalidated, "ticker", "left_anti") for df in candidate_dfs
            ]
            candidate_dfs.append(
                self._history.read().join(invalidated, "ticker", "left_semi")
            )
        return union_all(
            df.select(*PRICE_KEY, "usd_close") for df in candidate_dfs
        ).filter(is_valid)


class PortfolioTilesStream(MarkedPortfoliosStream):
    """Maintains each portfolio's home-screen tile: its market value and daily P&L."""

    name = "portfolio_tiles"
    schema = (
        "portfolio_id bigint, market_value double, daily_pnl double, priced_on date"
    )

    def summarize(self, marked_holdings: DataFrame) -> DataFrame:
        return build_portfolio_tiles(marked_holdings)


class RebalanceNudgesStream(MarkedPortfoliosStream):
    """Flags asset classes that have drifted from their target weights as prices move.

    A nudge is cleared once the drift is back within the threshold.
    """

    name = "rebalance_nudges"
    inputs = ("holdings", "portfolios")
    schema = (
        "portfolio_id bigint, nudges array<struct<asset_class string, current_weight double, "
        "target_weight double, drift double>>"
    )

    def summarize(self, marked_holdings: DataFrame) -> DataFrame:
        book = build_portfolio_book(
            marked_holdings, self._warehouse.table("portfolios")
        )
        return book.select("portfolio_id", drifted_targets().alias("nudges"))

    def result(self) -> DataFrame:
        return super().result().select("portfolio_id", inline("nudges"))


class BrokerImportReviewsStream(TableStream):
    """Maintains a review of each portfolio's latest usable import and quarantines invalid records."""

    name = "broker_import_reviews"
    source = "broker_imports"

    def __init__(self, warehouse: Warehouse, output_dir: str):
        super().__init__(warehouse, output_dir)
        import_ddl = "portfolio_id bigint, import_id bigint, received_at timestamp"
        metrics_ddl = "total_value double, herfindahl_index double, worst_pnl double"
        self._reviews = self._journal(
            "reviews", f"{import_ddl}, n_positions bigint, {metrics_ddl}"
        )
        rejection_ddl = "record_no bigint, raw_text string, reason string"
        self._quarantine = self._journal("quarantine", f"{import_ddl}, {rejection_ddl}")

    def apply(self, batch: DataFrame) -> None:
        records = reliable_checkpoint(parse_broker_imports(batch))
        reviews = build_import_reviews(
            get_accepted_positions(records), self._warehouse.table("portfolios")
        )
        write_tasks = [
            partial(self._quarantine.append, get_rejected_records(records)),
            partial(self._reviews.append, reviews),
        ]
        run_concurrently(self._warehouse.spark, write_tasks)

    def result(self) -> DataFrame:
        latest_reviews = get_latest_per_key(
            self._reviews.rows(), ["portfolio_id"], [*IMPORT_ORDER, "batch"]
        )
        return latest_reviews.drop("received_at", "batch")

    def quarantined(self) -> DataFrame:
        """Return deduplicated invalid records and unreadable payloads, with their rejection reason."""
        return self._quarantine.latest(["import_id", "record_no"])
