"""Apply one corpus operator to a Parquet table of documents and write the result to a new directory."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackfence.llm.decontamination import drop_contaminated
from trackfence.llm.exact_dedup import drop_exact_duplicates
from trackfence.llm.jaccard_join import ShingleSimilarity, drop_near_duplicates
from trackfence.llm.language import (
    PieceVocabulary,
    identify_languages,
    load_language_model,
    train_language_model,
)
from trackfence.llm.line_dedup import deduplicate_lines
from trackfence.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from trackfence.llm.passage_dedup import deduplicate_passages
from trackfence.llm.queries import END_OF_DOCUMENT_ID, N_SHARDS, SEQUENCE_TOKENS
from trackfence.llm.sharding import Records, SlotMap, write_shards
from trackfence.llm.tokens import count_tokens, load_encoder
from trackfence.llm.toxicity import (
    load_toxicity_model,
    score_toxicity,
    train_toxicity_model,
)
from trackfence.runtime.session import build_session

OPTIONS = {
    "--docs": {
        "required": True,
        "metavar": "TABLE",
        "help": "Parquet documents with doc_id and text",
    },
    "--output": {
        "required": True,
        "metavar": "FOLDER",
        "help": "a folder that doesn't exist yet",
    },
    "--model": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the output of the training command",
    },
    "--labels": {
        "required": True,
        "metavar": "TABLE",
        "help": "Parquet labels with doc_id and toxic",
    },
    "--benchmark": {
        "required": True,
        "metavar": "TABLE",
        "help": "Parquet items with item_id and text",
    },
    "--percent": {
        "type": int,
        "default": ShingleSimilarity.percent,
        "help": "the least Jaccard similarity",
    },
    "--capacity": {
        "type": int,
        "default": SEQUENCE_TOKENS,
        "help": "tokens in a training sequence",
    },
    "--end-id": {
        "type": int,
        "default": END_OF_DOCUMENT_ID,
        "help": "the token that follows each document",
    },
    "--shards": {
        "type": int,
        "help": f"how many shards: {N_SHARDS} at first, and then as many as before",
    },
    "--maps": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the versions of the slot map are stored",
    },
    "--rebalance": {
        "action": "store_true",
        "help": "edit the latest slot map instead of making the first",
    },
}

Command = Callable[[DataFrame, argparse.Namespace], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as a command that takes ``--docs``, ``--output`` and the named :data:`OPTIONS`."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, ("--docs", "--output", *options))
        return handler

    return register


@command("train-language")
def _train_language(docs: DataFrame, options: argparse.Namespace) -> None:
    """Train and save a language identification model, using the lang column as the label."""
    train_language_model(docs, PieceVocabulary()).save(
        docs.sparkSession, options.output
    )


@command("language", "--model")
def _identify_languages(docs: DataFrame, options: argparse.Namespace) -> None:
    """Add each document's predicted language and its probability."""
    model = load_language_model(docs.sparkSession, options.model, PieceVocabulary())
    identify_languages(docs, model).write.parquet(options.output)


@command("train-toxicity", "--labels")
def _train_toxicity(docs: DataFrame, options: argparse.Namespace) -> None:
    """Train a toxicity classifier on the labelled documents and save it."""
    train_toxicity_model(docs, docs.sparkSession.read.parquet(options.labels)).save(
        docs.sparkSession, options.output
    )


@command("toxicity", "--model")
def _score_toxicity(docs: DataFrame, options: argparse.Namespace) -> None:
    """Add each document's toxicity score."""
    score_toxicity(
        docs, load_toxicity_model(docs.sparkSession, options.model)
    ).write.parquet(options.output)


@command("drop-copies")
def _drop_exact_duplicates(docs: DataFrame, options: argparse.Namespace) -> None:
    """Drop exact duplicate documents, ignoring whitespace."""
    drop_exact_duplicates(docs).write.parquet(options.output)


@command("drop-near-copies", "--percent")
def _drop_near_duplicates(docs: DataFrame, options: argparse.Namespace) -> None:
    """Drop near-duplicate documents by word shingle similarity, keeping one per group."""
    drop_near_duplicates(
        docs, ShingleSimilarity(percent=options.percent)
    ).write.parquet(options.output)


@command("drop-leaks", "--benchmark")
def _drop_contaminated(docs: DataFrame, options: argparse.Namespace) -> None:
    """Drop documents that contain a benchmark passage."""
    drop_contaminated(
        docs, docs.sparkSession.read.parquet(options.benchmark)
    ).write.parquet(options.output)


@command("cut-lines")
def _deduplicate_lines(docs: DataFrame, options: argparse.Namespace) -> None:
    """Remove lines that are exact or near duplicates of an earlier line."""
    deduplicate_lines(docs).write.parquet(options.output)


@command("cut-passages")
def _deduplicate_passages(docs: DataFrame, options: argparse.Namespace) -> None:
    """Remove long passages that duplicate earlier text in the corpus."""
    deduplicate_passages(docs).write.parquet(options.output)


@command("count-tokens")
def _count_tokens(docs: DataFrame, options: argparse.Namespace) -> None:
    """Count each document's bytes and tokens."""
    count_tokens(docs, load_encoder()).write.parquet(options.output)


@command("pack", "--capacity", "--end-id")
def _pack(docs: DataFrame, options: argparse.Namespace) -> None:
    """Pack the documents' tokens into training sequences."""
    pieces_df = split_into_pieces(
        docs, load_encoder(), options.capacity, options.end_id
    )
    assemble_sequences(
        assign_pieces_to_sequences(pieces_df, options.capacity)
    ).write.parquet(options.output)


@command("shard", "--maps", "--shards", "--rebalance")
def _shard(docs: DataFrame, options: argparse.Namespace) -> None:
    """Write the documents to shards balanced by byte size, then save the slot map used to assign them."""
    records = Records(docs)
    if options.rebalance:
        slot_map = records.rebalance(
            SlotMap.load(docs.sparkSession, options.maps), options.shards
        )
    else:
        slot_map = records.plan(N_SHARDS if options.shards is None else options.shards)
    write_shards(docs, slot_map, options.output)
    slot_map.save(docs.sparkSession, options.maps)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the scheduler sees a non-zero exit code."""
    parser = argparse.ArgumentParser(prog="trackfence.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.run(spark.read.parquet(args.docs), args)
