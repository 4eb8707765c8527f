"""Command-line entry point: ``python -m encore features train score --data ... --workspace ...``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime

from encore.errors import EncoreError
from encore.functions.periods import FREQUENCIES
from encore.plans.stages import STAGES, Run
from encore.session import build_session
from encore.settings import BoostingParams, Settings
from encore.sources.database import JdbcDatabase
from encore.sources.extracts import Extracts
from encore.sources.workspace import Workspace


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Options that map to settings share their names and defaults."""
    parser = argparse.ArgumentParser(
        "encore", description="Predict which season subscribers will renew."
    )
    parser.add_argument(
        "stages", nargs="+", choices=STAGES, help="the stages to run, in this order"
    )

    io_group = parser.add_argument_group("places")
    io_group.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input"
    )
    io_group.add_argument(
        "--workspace",
        required=True,
        help="shared folder for feature sets, models and scores",
    )
    io_group.add_argument(
        "--category-sheet", help="CSV to take the event categories from"
    )
    io_group.add_argument(
        "--jdbc-url",
        help="product database for update_db (default: a table in the workspace)",
    )
    io_group.add_argument(
        "--run-id",
        help="record finished stages under this name, and skip them on a restart",
    )

    run_group = parser.add_argument_group("settings")
    run_group.add_argument(
        "--tenants", nargs="+", help="tenants to cover (default: all)"
    )
    run_group.add_argument(
        "--product-line", default=Settings.product_line, help="default: %(default)s"
    )
    run_group.add_argument(
        "--frequency",
        default=Settings.frequency,
        choices=FREQUENCIES,
        help="default: %(default)s",
    )
    run_group.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="time to score at (default: when the run began)",
    )
    run_group.add_argument(
        "--publish",
        action="store_true",
        help="store the scores and update the profile attributes",
    )
    run_group.add_argument(
        "--recode-categories",
        action="store_true",
        help="count e.g. Musicals as Broadway",
    )
    run_group.add_argument(
        "--true-lead-delta",
        action="store_true",
        help="use the real yearly change in lead time",
    )
    run_group.add_argument(
        "--save-full-model",
        action="store_true",
        help="score with the model of all seasons",
    )
    run_group.add_argument(
        "--diagnostics",
        action="store_true",
        help="also store curves, thresholds and top features",
    )
    run_group.add_argument(
        "--trials",
        type=int,
        default=Settings.trials,
        help="boosting settings to cross-validate",
    )
    run_group.add_argument(
        "--tuning-timeout",
        type=float,
        help="seconds after which no further trial starts",
    )

    boosting_group = parser.add_argument_group("boosting")
    for field in fields(BoostingParams):
        option = f"--{field.name.replace('_', '-')}"
        boosting_group.add_argument(
            option, type=field.type, default=field.default, help="default: %(default)s"
        )
    return parser


def settings_from_args(args: argparse.Namespace) -> Settings:
    """Build ``Settings`` from the parsed command-line arguments."""
    values = vars(args) | {
        "tenants": tuple(args.tenants) if args.tenants else None,
        "boosting": BoostingParams(
            **{
                field.name: getattr(args, field.name)
                for field in fields(BoostingParams)
            }
        ),
    }
    return Settings(**{field.name: values[field.name] for field in fields(Settings)})


def main(argv: Sequence[str] | None = None) -> int:
    """Run the stages and return the exit status."""
    args = build_parser().parse_args(argv)
    settings = settings_from_args(args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("encore").setLevel(logging.INFO)

    spark = build_session()
    run = Run(
        Extracts(spark, args.data, args.category_sheet),
        Workspace(spark, args.workspace),
        settings,
        args.run_id,
        JdbcDatabase(args.jdbc_url) if args.jdbc_url else None,
    )
    try:
        run.started_at(datetime.now()).execute(*args.stages)
    except EncoreError as error:
        print(f"encore: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
