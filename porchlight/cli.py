"""The command line: look up and run jobs, keep a live table current, or carry out a campaign for real."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime, timedelta
from typing import Any, get_args

from pyspark.sql import DataFrame

from porchlight import campaign
from porchlight.delivery.options import Delivery, Probing
from porchlight.delivery.send import clear_sent, send_backlog
from porchlight.operators.provider_health import BreakerRule
from porchlight.operators.targeting import ConfidenceTier
from porchlight.plans.catalog import discover_jobs
from porchlight.session import create_session
from porchlight.sources.appendable import Scope
from porchlight.sources.store import Store
from porchlight.sources.tables import read_tables
from porchlight.streaming.catalog import LIVE_TABLES, open_live_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a campaign run or backlog batch failed."""
    options = _build_parser().parse_args(argv)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="porchlight", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    job_name_kwargs = {
        "choices": sorted(discover_jobs()),
        "metavar": "name",
        "help": "see the list command",
    }
    describe = subparsers.add_parser(
        "describe", help="tell what a job computes and which settings it has"
    )
    describe.set_defaults(command=_describe_job)
    describe.add_argument("name", **job_name_kwargs)

    job = subparsers.add_parser("job", help="run one job; none of them messages anyone")
    job.set_defaults(command=_run_job, fail=job.error)
    job.add_argument("name", **job_name_kwargs)
    job.add_argument("--data", required=True, help="the folder of the source tables")
    job.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword argument of the job",
    )

    watch = subparsers.add_parser(
        "watch", help="keep a live table current as files land in its source table"
    )
    watch.set_defaults(command=_watch, fail=watch.error)
    watch.add_argument("name", choices=sorted(LIVE_TABLES))
    watch.add_argument("--data", required=True, help="the folder of the source tables")
    watch.add_argument(
        "--store",
        required=True,
        help="the shared folder for the table and its checkpoint",
    )
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as every '1 minute'; else catch up once",
    )
    watch.add_argument(
        "--max-lateness",
        metavar="INTERVAL",
        help="let state go after this long, such as '2 days'",
    )
    watch.add_argument(
        "--run-date", type=date.fromisoformat, help="the coming run, for the audience"
    )

    run = subparsers.add_parser("run", help="build, validate, send and report")
    run.set_defaults(command=_run_campaigns, fail=run.error)
    mode_group = run.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--campaign", help="run this campaign with the reactivation audience"
    )
    mode_group.add_argument(
        "--configured",
        action="store_true",
        help="run every campaign of campaign_config",
    )
    mode_group.add_argument(
        "--resume",
        nargs="+",
        metavar="CAMPAIGN",
        help="go on from these campaigns' stored snapshots",
    )
    run.add_argument(
        "--data", help="the folder of the source tables; not needed with --resume"
    )
    run.add_argument(
        "--freeze-scores",
        action="store_true",
        help="with --configured: retries keep the first audiences",
    )
    run.add_argument(
        "--high-confidence",
        action="store_true",
        help="with --configured: demand more of partial scores",
    )
    _add_sending_options(run)

    backlog = subparsers.add_parser(
        "backlog", help="send the recipients of the store's dropped batches"
    )
    backlog.set_defaults(command=_send_backlog, fail=backlog.error)
    backlog.add_argument(
        "--data",
        required=True,
        help="the folder of the profiles and the suppression list",
    )
    _add_sending_options(backlog)

    clear = subparsers.add_parser(
        "clear",
        help="forget who was sent a campaign on a day, so that it is sent again",
    )
    clear.set_defaults(command=_clear)
    clear.add_argument("--store", required=True)
    clear.add_argument("--campaign", required=True)
    clear.add_argument("--run-date", required=True, type=date.fromisoformat)
    return parser


def _add_sending_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add(
        "--store",
        required=True,
        help="the shared folder of the ledger, snapshots, reports and outbox",
    )
    add("--run-date", required=True, type=date.fromisoformat)
    add("--run-id", required=True)
    add(
        "--provider",
        required=True,
        metavar="MODULE:FACTORY",
        help="makes a provider client",
    )
    add(
        "--scope",
        choices=get_args(Scope),
        default=Delivery.scope,
        help="send once per day or once ever",
    )
    add(
        "--idempotency-keys",
        action="store_true",
        help="give each recipient an idempotency key",
    )
    add(
        "--senders",
        type=int,
        default=Delivery.senders,
        help="the most tasks that call the provider at once",
    )
    add("--calls-per-second", type=float, help="a rate limit for all senders together")
    add(
        "--breaker",
        type=int,
        metavar="N",
        help="stop a sender after N failed batches in a row",
    )
    add(
        "--cooldown",
        type=float,
        metavar="SECONDS",
        help="share the breaker and probe after this wait",
    )
    add(
        "--deadline",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="start no call from this UTC time on",
    )


def _list_jobs(options: argparse.Namespace) -> int:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _describe_job(options: argparse.Namespace) -> int:
    job = discover_jobs()[options.name]
    print(inspect.getdoc(job))
    if job.__kwdefaults__:
        print("\nSettings and their defaults:")
        for name, default in job.__kwdefaults__.items():
            print(f"  {name} = {default}")
    return 0


def _run_job(options: argparse.Namespace) -> int:
    job = discover_jobs()[options.name]
    try:
        settings = dict(_parse_setting(job, text) for text in options.set)
    except ValueError as exc:
        options.fail(str(exc))
    result = job(create_session(), options.data, **settings)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
    return 0


def _parse_setting(job: Callable[..., DataFrame], text: str) -> tuple[str, Any]:
    """Parse NAME=VALUE as a string, ISO date, seconds or JSON, based on the type of the argument's default."""
    name, _, value = text.partition("=")
    defaults = job.__kwdefaults__ or {}
    if name not in defaults:
        raise ValueError(
            f"{job.__name__} has no setting {name!r}; it has: {', '.join(defaults) or 'none'}"
        )
    match defaults[name]:
        case str() | None:
            return name, value
        case date():
            return name, date.fromisoformat(value)
        case timedelta():
            return name, timedelta(seconds=float(value))
        case default if is_dataclass(default):
            return name, replace(default, **json.loads(value))
        case _:
            return name, json.loads(value)


def _watch(options: argparse.Namespace) -> int:
    settings = {
        name: value
        for name in ("max_lateness", "run_date")
        if (value := getattr(options, name))
    }
    try:
        live_table = open_live_table(
            options.name,
            options.data,
            Store(create_session(), options.store),
            **settings,
        )
    except ValueError as exc:
        options.fail(str(exc))
    if options.every:
        live_table.start(processingTime=options.every).awaitTermination()
    else:
        live_table.catch_up()
    if live_table.exists():
        live_table.read().show(truncate=60)
    return 0


def _delivery(options: argparse.Namespace) -> Delivery:
    try:
        return Delivery(
            provider=pkgutil.resolve_name(options.provider),
            scope=options.scope,
            idempotency_keys=options.idempotency_keys,
            senders=options.senders,
            calls_per_second=options.calls_per_second,
            breaker=(
                None
                if options.breaker is None
                else BreakerRule(options.breaker, options.breaker)
            ),
            probing=None if options.cooldown is None else Probing(options.cooldown),
            deadline=options.deadline,
        )
    except (ImportError, AttributeError, ValueError) as exc:
        options.fail(str(exc))


def _send_backlog(options: argparse.Namespace) -> int:
    delivery = _delivery(options)
    store = Store(create_session(), options.store)
    sources = read_tables(
        store.spark, options.data, "renter_profiles", "suppression_list"
    )
    result = send_backlog(
        store, store.calls.read(), *sources, options.run_date, options.run_id, delivery
    )
    result.decisions.groupBy("decision").count().show()
    return 0 if result.outcomes.filter("outcome != 'sent'").isEmpty() else 1


def _clear(options: argparse.Namespace) -> int:
    clear_sent(
        Store(create_session(), options.store), options.campaign, options.run_date
    )
    return 0


def _run_campaigns(options: argparse.Namespace) -> int:
    if not options.data and not options.resume:
        options.fail("--data is required unless --resume is given")
    run_args = options.run_date, options.run_id, _delivery(options)
    store = Store(create_session(), options.store)
    if options.resume:
        runs = campaign.run_from_snapshots(store, options.resume, *run_args)
    elif options.configured:
        tier = ConfidenceTier() if options.high_confidence else None
        runs = campaign.run_scored_campaigns(
            options.data, store, *run_args, freeze=options.freeze_scores, tier=tier
        )
    else:
        runs = campaign.run_campaign(options.data, store, options.campaign, *run_args)
    runs.show(campaign.MAX_CAMPAIGNS, truncate=False)
    return 0 if runs.filter("status = 'failed'").isEmpty() else 1
