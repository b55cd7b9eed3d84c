"""Command-line interface with one subcommand per job and one argument per job parameter."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from termspace.linalg.svd import SvdSettings
from termspace.operators.analysis import load_english_stop_words
from termspace.plans import (
    delivery_jobs,
    dump_to_model,
    matrix_jobs,
    model_jobs,
    text_jobs,
)
from termspace.runtime.session import start_session
from termspace.sources.parquet import save_table
from termspace.sources.text_files import read_lines, read_word_list

AnalysisFn = Callable[[SparkSession, str], DataFrame]


def _resolve_analysis(name: str) -> AnalysisFn:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"termspace.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"termspace.queries has no {name}") from error


def run_analysis(
    spark: SparkSession, analysis: AnalysisFn, tables: str, output: str
) -> None:
    """Run a built-in analysis and save the result as a table."""
    save_table(analysis(spark, tables), output)


COMMANDS = {
    "dump-to-model": dump_to_model.build_model,
    "tokenize": text_jobs.tokenize_dump,
    "profile-terms": text_jobs.profile_terms,
    "compare-settings": text_jobs.compare_settings,
    "load-documents": text_jobs.load_documents,
    "count-words": text_jobs.count_words,
    "top-words": text_jobs.top_words,
    "most-frequent-word": text_jobs.most_frequent_words,
    "list-words": text_jobs.list_raw_words,
    "count-terms": text_jobs.count_terms,
    "word-list": text_jobs.make_word_list,
    "dictionary": text_jobs.make_dictionary,
    "extend-dictionary": text_jobs.grow_dictionary,
    "word-bags": text_jobs.build_word_bags,
    "tfidf": matrix_jobs.build_tfidf_matrix,
    "export-counts": matrix_jobs.export_token_counts,
    "load-counts": matrix_jobs.load_dense_counts,
    "reweigh-counts": matrix_jobs.reweigh_dense_counts,
    "qr": matrix_jobs.factor_dense_matrix,
    "dump-to-r": matrix_jobs.factor_dump,
    "svd": matrix_jobs.decompose_dense_counts,
    "fit-model": model_jobs.fit_model,
    "update-model": model_jobs.add_token_files,
    "place": model_jobs.place_documents,
    "word-vectors": model_jobs.fit_context_model,
    "align-model": model_jobs.align_model,
    "audit": delivery_jobs.audit_dump,
    "merge-documents": delivery_jobs.merge_documents,
    "merge-tokens": delivery_jobs.merge_tokens,
    "deliver": delivery_jobs.deliver,
    "stream-tokens": delivery_jobs.stream_tokens,
    "stream-top-words": delivery_jobs.stream_top_words,
    "stream-statistics": delivery_jobs.stream_statistics,
    "stream-dictionary": delivery_jobs.stream_dictionary,
    "stream-vectors": delivery_jobs.stream_vectors,
    "stream-r": delivery_jobs.stream_r,
    "stream-svd": delivery_jobs.stream_svd,
    "analyse": run_analysis,
}

# argparse settings for each job parameter. Defaults come from the job's signature.
POSITIONAL_ARGUMENTS = {
    "dump": {"help": "XML dump: a file, a folder or a glob"},
    "files": {"help": "text files: a file, a folder or a glob"},
    "tokens": {"help": "token lines: a file, a folder or a glob"},
    "matrix": {"help": "dense matrix: a file, a folder or a glob"},
    "lines": {"help": "dense count matrix: a file, a folder or a glob"},
    "counts": {"help": "table of term counts"},
    "word_list": {"help": "word list, one word per line"},
    "dictionary": {"help": "dictionary of index<TAB>word lines"},
    "model": {"help": "folder of a stored model"},
    "earlier": {"help": "folder of the stored model whose axes are to be used"},
    "store": {"help": "folder of the store; it is created if need be"},
    "delivery": {
        "help": "a name for this delivery; one that was applied before is ignored"
    },
    "inbox": {"help": "folder of delivered lines"},
    "arrivals": {"help": "folder in which files of dense matrix lines arrive"},
    "state": {"help": "folder for the stream's table and progress"},
    "columns": {"type": int, "help": "number of values in a line"},
    "analysis": {
        "type": _resolve_analysis,
        "help": "module and function in termspace.queries, such as corpus.tfidf_search",
    },
    "tables": {"help": "folder of the input tables"},
    "output": {"help": "folder to write; earlier output is replaced"},
}
OPTIONS = {
    "stop_words": {
        "metavar": "FILE",
        "help": "stop list, one word per line (default: Spark's English list)",
    },
    "greedy": {
        "action": "store_true",
        "help": "let a text run to the last quote of its line",
    },
    "spaced": {
        "action": "store_true",
        "help": "replace entities by spaces instead of deleting them",
    },
    "k": {"type": int, "help": "number of words (default: %(default)s)"},
    "size": {"type": int, "help": "number of terms (default: %(default)s)"},
    "width": {
        "type": int,
        "help": "number of values in a line (default: what most lines have)",
    },
    "window": {
        "type": int,
        "help": "how many positions apart words are neighbours (default: %(default)s)",
    },
    "dense": {"action": "store_true", "help": "write every weight, zeros included"},
    "raw_counts": {
        "action": "store_true",
        "help": "model counts instead of TF-IDF, so that the model can be updated",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, and look for new files this often, such as '1 minute'",
    },
    "rank": {"type": int, "help": "number of components (default: %(default)s)"},
    "oversampling": {
        "type": int,
        "help": "spare columns in the sketch (default: %(default)s)",
    },
    "power_iterations": {
        "type": int,
        "help": "further passes that sharpen the sketch (default: %(default)s)",
    },
    "seed": {
        "type": int,
        "help": "seed of the random test matrix (default: %(default)s)",
    },
}


def _add_argument(
    subparser: argparse.ArgumentParser, name: str, default: object
) -> None:
    if name in POSITIONAL_ARGUMENTS:
        subparser.add_argument(name, metavar=name.upper(), **POSITIONAL_ARGUMENTS[name])
    elif isinstance(default, SvdSettings):
        for setting, value in vars(default).items():
            _add_argument(subparser, setting, value)
    elif name != "spark":
        flag = "--" + name.replace("_", "-")
        subparser.add_argument(
            flag,
            default=None if default is inspect.Parameter.empty else default,
            **OPTIONS[name],
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termspace", description="Build term matrices and factor them on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(subparser, parameter.name, parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("termspace").setLevel(logging.INFO)

    parameters = inspect.signature(args["job"]).parameters
    if "settings" in parameters:
        args["settings"] = SvdSettings(
            **{name: args[name] for name in vars(SvdSettings())}
        )
    spark = args["spark"] = SparkSession.getActiveSession() or start_session()
    if "stop_words" in parameters:
        path = args["stop_words"]
        args["stop_words"] = (
            read_word_list(spark, path) if path else load_english_stop_words(spark)
        )
    if "lines" in parameters:
        args["lines"] = read_lines(spark, args["lines"])
    args["job"](**{name: args[name] for name in parameters})
