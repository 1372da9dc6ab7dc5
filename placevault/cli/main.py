"""Parse command-line arguments and run the selected job."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc

from pyspark.sql import SparkSession

import placevault
from placevault.cli import commands
from placevault.jobs import access, intake, publish, repair
from placevault.places.provinces import belgian_province_lookup, build_province_lookup
from placevault.runtime import filesystem

# Each job takes the SparkSession, then these positional arguments, then the options as keywords.
_COMMANDS = {
    "publish-feed-places": (
        publish.publish_feed_places,
        "feeds output keys --provinces --quarantine",
    ),
    "publish-places": (
        publish.publish_places,
        "lines output keys quarantine --provinces",
    ),
    "publish-lossless": (
        publish.publish_lossless_long_table,
        "lines output keys quarantine --provinces",
    ),
    "publish-classic": (
        publish.publish_classic_long_table,
        "feeds output keys --provinces --keep-keys --quarantine",
    ),
    "publish-resumably": (commands.publish_resumably, "feeds output keys release"),
    "read": (access.read_in_clear, "table keys --rows"),
    "describe": (access.describe_long_table, "table --rows"),
    "pseudonymise": (access.copy_with_pseudonyms, "table output"),
    "copy-for-analysts": (commands.copy_for_analysts, "table keys output salt_file"),
    "load-feeds": (intake.load_feeds, "feeds output quarantine --strict"),
    "validate": (commands.validate, "feeds output"),
    "ingest": (commands.ingest, "lines output"),
    "load-snapshot": (commands.load_snapshot, "feeds table"),
    "merge": (commands.merge, "lines table"),
    "republish-brand": (commands.republish_brand, "lines table brand"),
    "rotate-keys": (commands.rotate_keys, "table keys output new_keys"),
    "repair-tokens": (repair.repair_tokens, "table keys output quarantine"),
    "erase-keys": (commands.erase_keys, "feeds keys erasure_log --max-share"),
    "stream-ingest": (commands.stream_ingest, "inbox output --provinces --every"),
    "stream-dedup": (commands.stream_dedup, "inbox output --every"),
    "stream-publish": (commands.stream_publish, "inbox output keys --every"),
    "stream-latest": (commands.stream_latest, "inbox output --provinces --every"),
    "stream-counts": (commands.stream_counts, "inbox output --provinces --every"),
    "stream-labels": (commands.stream_labels, "inbox output table --every"),
    "query": (commands.query, "name folder --output --rows"),
}
_LOCATION_HELP = {
    "feeds": "folder with one JSON-lines file or subfolder per brand",
    "lines": "Parquet table of delivery lines",
    "inbox": "folder in which Parquet files of delivery lines arrive",
    "table": "table of places",
    "output": "where to write the result",
    "keys": "key store",
    "new_keys": "key store to create",
    "quarantine": "where to write what is set aside",
    "erasure_log": "table to which the erased ids are appended",
    "folder": "folder of tables, each stored as <name>.parquet",
}
_ARGUMENTS = {
    **{name: {"help": help_text} for name, help_text in _LOCATION_HELP.items()},
    "release": {"help": "name of this publish; give the same name to resume it"},
    "brand": {"help": "brand, in upper case"},
    "salt_file": {"help": "local file that holds the secret salt"},
    "name": {"help": "name of the query"},
    "--provinces": {
        "help": "Parquet table of postal ranges to use instead of Belgium's"
    },
    "--keep-keys": {
        "help": "keep the stored keys instead of renewing all",
        "action": "store_true",
    },
    "--quarantine": {
        "help": "where to append damaged lines, instead of beside the keys"
    },
    "--strict": {
        "help": "load only lines that are one plain JSON object",
        "action": "store_true",
    },
    "--max-share": {
        "help": "refuse to erase more of the keys",
        "type": float,
        "default": 0.1,
    },
    "--every": {"help": "keep running, with a batch at an interval like '1 minute'"},
    "--output": {"help": "new location for the whole result, as Parquet"},
    "--rows": {"help": "how many rows to show", "type": int, "default": 20},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line in the active or a new Spark session."""
    options = vars(_build_parser().parse_args(argv))
    job, arg_spec = _COMMANDS[options.pop("command")]
    positional_args = {
        name: options.pop(name)
        for name in arg_spec.split()
        if not name.startswith("--")
    }
    n_rows = options.pop("rows", None)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(placevault.__name__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName(placevault.__name__).getOrCreate()
    filesystem.require_disjoint_paths(
        spark,
        *(positional_args[name] for name in positional_args if name in _LOCATION_HELP)
    )
    if options.get("provinces"):
        options["provinces"] = build_province_lookup(
            spark.read.parquet(options["provinces"])
        )
    elif "provinces" in options:
        options["provinces"] = belgian_province_lookup(spark)

    result = job(spark, *positional_args.values(), **options)
    if n_rows:
        result.show(n_rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog=placevault.__name__, description=placevault.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (job, arg_spec) in _COMMANDS.items():
        summary = getdoc(job).partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for argument in arg_spec.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
