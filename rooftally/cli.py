"""CLI: ``python -m rooftally <job> --input-dir ...``. Each job's options are derived from its function signature."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from rooftally.jobs import JOBS
from rooftally.kernels.completions import KEY_VARIABLE, ChatService
from rooftally.session import start_session


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _parse_chat_service(text: str) -> ChatService:
    name, url = _parse_key_value(text)
    return ChatService(url, name)


_OPTIONS = {
    "input_dir": {"help": "folder of the raw tables"},
    "output_dir": {
        "help": "folder of results, stores and models; without it, a new one under spark.checkpoint.dir"
    },
    "as_of": {
        "type": datetime.date.fromisoformat,
        "help": "day from which listings' months to availability count",
    },
    "criteria": {
        "type": _parse_key_value,
        "nargs": "+",
        "metavar": "COLUMN=VALUE",
        "help": "what listings must equal",
    },
    "form": {
        "type": _parse_key_value,
        "nargs": "+",
        "metavar": "COLUMN=VALUE",
        "help": "the owner's answers",
    },
    "ignore_unknown": {
        "action": "store_true",
        "help": "skip criteria that name no column instead of failing",
    },
    "questions": {
        "nargs": "+",
        "metavar": "QUESTION",
        "help": "questions to answer instead of the table's",
    },
    "language_model": {
        "type": _parse_chat_service,
        "metavar": "NAME=URL",
        "help": f"model and its chat-completions endpoint; executors read the key from {KEY_VARIABLE}",
    },
    "pseudonym_secret": {
        "type": lambda path: Path(path).read_text().strip(),
        "metavar": "FILE",
        "help": "file with the secret that goes into owners' pseudonyms",
    },
    "seed": {"type": int, "help": "seed of the draw"},
    "count": {"type": int, "help": "how many listings to give per request"},
    "deviations": {
        "type": float,
        "help": "standard deviations beyond which a price is removed",
    },
    "min_share": {
        "type": float,
        "help": "share of all searches from which criteria count as popular",
    },
    "files_per_batch": {"type": int, "help": "most files in one micro-batch"},
    "poll_seconds": {
        "type": int,
        "help": "keep running and look for new files this often",
    },
    "listings_csv": {"help": "the listings file, or a folder of such files"},
    "customers_csv": {"help": "the customers' account file"},
    "owners_csv": {"help": "the owners' account file"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="rooftally", description="Spark jobs behind a property-listings site."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                continue
            flag = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of previewing it",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless started through spark-submit"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and save or preview its result."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    master = options.pop("master")
    save_to = options.pop("save_to")
    options |= {
        name: dict(options[name]) for name in ("criteria", "form") if name in options
    }
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rooftally").setLevel(logging.INFO)

    result_df = job(start_session(master), **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=80)
