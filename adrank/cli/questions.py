"""CLI commands that query the result tables and print a single line of JSON."""

from collections.abc import Sequence
from datetime import date

from adrank.cli.options import Arguments, build_database, print_json
from adrank.functions.dates import resolve_run_date
from adrank.models import MODELS, Model, Rankings, model_named
from adrank.operators import lookups
from adrank.operators.stats import stats
from adrank.session import build_session
from adrank.sources.store import Store


def recommendations(args: Arguments) -> None:
    """Print an advertiser's recommendations for a given date."""
    run_date = resolve_run_date(args.date)
    rankings = _read_advertiser_rankings(args, [model_named(args.model)], [run_date])
    print_json(lookups.recommendations(rankings, args.advertiser, args.model, run_date))


def history(args: Arguments) -> None:
    """Print an advertiser's recent ranking history for both models."""
    print_json(
        lookups.history(
            _read_advertiser_rankings(args, MODELS),
            args.advertiser,
            args.date,
            args.days,
        )
    )


def statistics(args: Arguments) -> None:
    """Print the advertiser count, the advertisers whose rankings change most, and model matches."""
    print_json(stats(_read_rankings(args)))


def _read_advertiser_rankings(
    args: Arguments, models: Sequence[Model], days: list[date] | None = None
) -> Rankings:
    if not args.results.startswith("jdbc:"):
        return _read_rankings(args, days)
    database = build_database(args.results, args)
    return {model: database.read_advertiser(model, args.advertiser) for model in models}


def _read_rankings(args: Arguments, days: list[date] | None = None) -> Rankings:
    if args.results.startswith("jdbc:"):
        return build_database(args.results, args).rankings()
    store = Store(build_session(), args.results)
    # Fail fast: a mistyped path would otherwise look like an ad network with no recommendations.
    if not store.has_result_tables():
        raise SystemExit(f"there are no result tables under {args.results}")
    return store.rankings(days)


COMMANDS = {
    "recommendations": (
        recommendations,
        "advertiser model --results --properties --tables --date",
    ),
    "history": (history, "advertiser --results --properties --tables --date --days"),
    "stats": (statistics, "--results --properties --tables"),
}
