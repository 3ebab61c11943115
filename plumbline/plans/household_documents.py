"""End-to-end household job, from raw documents to statements."""

from datetime import date

from pyspark.sql import DataFrame

from plumbline.plans.portfolio_review import run_portfolio_review
from plumbline.session import materialize
from plumbline.sinks.dated import publish_tables
from plumbline.sources.household_documents import (
    parse_household_documents,
    get_parsed_holdings,
    get_parsed_portfolios,
    get_rejected_documents,
)
from plumbline.sources.warehouse import Warehouse


def review_household_documents(
    warehouse: Warehouse, as_of: date, output_dir: str
) -> dict[str, DataFrame]:
    """Parse each household's JSON document, quarantine invalid ones, and review the rest.

    Writes `document_holdings`, `document_portfolios` and `quarantined_documents` in addition to the
    portfolio review tables. Each run parses the current documents once and overwrites its own date
    partition. Returns the written tables by name.
    """
    parsed = materialize(
        parse_household_documents(warehouse.table("household_documents"))
    )
    tables = publish_tables(
        output_dir,
        as_of,
        document_holdings=get_parsed_holdings(parsed),
        document_portfolios=get_parsed_portfolios(parsed),
        quarantined_documents=get_rejected_documents(parsed),
    )
    household_warehouse = warehouse.with_frames(
        holdings=tables["document_holdings"], portfolios=tables["document_portfolios"]
    )
    return tables | run_portfolio_review(household_warehouse, as_of, output_dir)
