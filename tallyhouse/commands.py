"""Registry of CLI jobs and queries. Each command's arguments are derived from its function signature."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    attribution,
    classifiers,
    dormancy,
    segments,
    training,
    trials,
    tuning,
)
from tallyhouse.models import queries as model_queries
from tallyhouse.plans.banking import audits, customers, ledger, loans, statements
from tallyhouse.plans.banking import queries as banking_queries
from tallyhouse.plans.market import corrections, history, quotes
from tallyhouse.plans.market import job as market_job
from tallyhouse.plans.market import queries as market_queries
from tallyhouse.plans.orders import capping, trading
from tallyhouse.plans.orders import job as order_job
from tallyhouse.plans.orders import queries as order_queries
from tallyhouse.plans.warehouse import intake, inventory, registration, sharing
from tallyhouse.plans.warehouse import queries as warehouse_queries
from tallyhouse.sources import catalog, datasets, deliveries
from tallyhouse.streaming import ingest, monitoring, topic
from tallyhouse.streaming import orders as live_orders
from tallyhouse.streaming import queries as stream_queries

STREAM_GROUP = "stream"

GROUP_SUMMARIES = {
    "files": "land deliveries and convert between formats",
    "market": "daily bars and quotes",
    "orders": "order files",
    "bank": "ledger, statements, customers, loans and audits",
    "warehouse": "catalog tables and shares",
    "model": "train, try and apply models",
    STREAM_GROUP: "follow a folder of Parquet files as they arrive",
    "query": "reports and jobs on a data folder",
}

JOBS: dict[str, dict[str, Callable]] = {
    "files": {"land": deliveries.land_feed, "convert": datasets.convert_dataset},
    "market": {
        "run": market_job.run_market_job,
        "profile": market_job.profile_stage,
        "dedupe": market_job.dedupe_stage,
        "mask": market_job.mask_stage,
        "etl": market_job.etl_stage,
        "check": market_job.check_stage,
        "repair": market_job.repair_stage,
        "rescore": market_job.rescore_stage,
        "ingest-daily": quotes.ingest_daily_quotes,
        "ingest-minutes": quotes.ingest_minute_quotes,
        "repair-dates": corrections.repair_dates,
        "refresh-history": history.refresh_history,
        "store": history.store_by_month,
        "read-store": history.read_stored_bars,
        "symbol-history": history.symbol_history,
    },
    "orders": {
        "run": order_job.run_order_job,
        "profile": order_job.profile_stage,
        "dedupe": order_job.dedupe_stage,
        "mask": order_job.mask_stage,
        "etl": order_job.etl_stage,
        "check": order_job.check_stage,
        "repair": order_job.repair_stage,
        "execution-quality": trading.measure_execution,
        "cap-at-fences": capping.cap_at_estimated_fences,
        "cap-repeatedly": capping.cap_repeatedly,
    },
    "bank": {
        "export-ledger": ledger.export_ledger,
        "check-double-entry": ledger.check_double_entry,
        "convert-statements": statements.convert_statements,
        "screen-customers": customers.screen_customers,
        "mask-customers": customers.write_masked_customers,
        "export-customers": customers.export_customers,
        "load-loans": loans.load_applications,
        "archive-audits": audits.archive_findings,
    },
    "warehouse": {
        "intake": intake.take_in,
        "register": registration.register_and_verify,
        "drop": catalog.drop_table,
        "ingest": ingest.ingest_new_files,
        "browse": catalog.browse_catalog,
        "inventory": inventory.schema_inventory,
        "topic-offsets": topic.stored_offsets,
        "share": sharing.share_table,
    },
    "model": {
        "train": training.run_price_model_job,
        "tune": tuning.tune_forest,
        "tune-winner": tuning.tune_winner,
        "try": trials.try_saved_models,
        "explain": attribution.explain_saved_model,
        "score": training.score_unpriced_orders,
        "loans": classifiers.model_loan_approval,
        "audits": classifiers.model_audit_risk,
        "fraud": classifiers.model_fraud,
        "dormancy": dormancy.model_dormancy,
        "segments": segments.segment_customers,
    },
    STREAM_GROUP: {
        "consume": live_orders.consume_orders,
        "check": live_orders.check_live_orders,
        "states": live_orders.track_order_states,
        "minutes": live_orders.track_minute_stats,
        "score": live_orders.score_pending_orders,
        "load-topic": topic.load_topic_files,
        "audit-alerts": monitoring.raise_audit_alerts,
        "aml-watch": monitoring.watch_large_transactions,
    },
}

PARAMETER_HELP = {
    "data_dir": "folder that holds each feed as <feed>.parquet",
    "input_path": "file or folder to read; its suffix names the format",
    "output_path": "folder to write; its suffix names the format",
    "output_folder": "folder for everything that the job writes",
    "report_path": "the JSON profile report or, from the check stage on, the quality report",
    "summary_path": "folder for an order table's counts and mean prices by status; its suffix names the format",
    "model_folder": "folder for the models and all that they need",
    "stop_after": "the last stage to run: land, profile, dedupe, mask, etl, check or repair",
    "multi_line": "quoted CSV cells may hold line breaks; each file is then read by one task",
    "every": "keep running, with a batch at this interval, such as '10 seconds'",
    "row_filter": "an SQL condition, which may use columns that are not published",
    "column_numbers": "columns by their position from 1, such as '1,4,5', or 'all'",
    "hidden": "columns that are never published",
}

# DataFrame parameters are passed as paths on the CLI. The parameter name determines which feed is read.
FEED_BY_PARAMETER = {
    "orders": "trade_orders",
    "messages": "order_messages",
    "accounts": "accounts",
    "entries": "ledger_entries",
    "customers": "kyc_customers",
    "lines": "bank_transactions",
    "reviewed": "reviewed_transactions",
    "applications": "loan_applications",
    "findings": "audit_findings",
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        market_queries,
        order_queries,
        banking_queries,
        warehouse_queries,
        model_queries,
        stream_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
