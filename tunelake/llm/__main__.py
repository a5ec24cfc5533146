"""Apply one corpus operator to a Parquet table and write its result as another."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from tunelake.llm.byte_bpe import ByteBpe, encode_documents, read_ranks
from tunelake.llm.chat_format import ChatTemplate, format_conversations
from tunelake.llm.corpus import configure_for_text
from tunelake.llm.fingerprints import fingerprint_documents
from tunelake.llm.jaccard_join import JoinSettings, drop_near_duplicates
from tunelake.llm.lm_scoring import NgramModel, cross_entropy_difference
from tunelake.llm.mixing import Mix, mix_documents
from tunelake.llm.repetition import RepetitionRules, drop_repetitive
from tunelake.llm.sanitise import DisclosurePolicy, sanitise_documents
from tunelake.llm.substring_dedup import remove_repeated_substrings
from tunelake.llm.token_counts import count_tokens
from tunelake.session import start_session


def _filter(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that pass the repetition rules."""
    return drop_repetitive(docs, _build_settings(args))


def _dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each class of near copies."""
    return drop_near_duplicates(docs, _build_settings(args))


def _strip(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove the long strings that occur more than once."""
    return remove_repeated_substrings(docs, args.length).drop("kept")


def _sanitise(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mask personal data and the terms that disclose it."""
    return sanitise_documents(docs, _build_settings(args))


def _score(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score the documents by their likeness to some of them."""
    return cross_entropy_difference(
        docs, docs.sparkSession.read.parquet(args.target), _build_settings(args)
    )


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Draw a temperature mix of the sources."""
    return mix_documents(docs, _build_settings(args))


def _count(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count each document's tokens."""
    return count_tokens(docs, args.tokenizer)


def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each text by its token ids."""
    return encode_documents(
        docs, ByteBpe(docs.sparkSession, read_ranks(args.ranks))
    ).drop("text")


def _fingerprint(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each text by its fingerprint."""
    return fingerprint_documents(docs).drop("text")


def _chat(turns: DataFrame, args: Namespace) -> DataFrame:
    """Render conversations as text with a loss mask."""
    return format_conversations(turns, _build_settings(args))


def _build_settings(args: Namespace) -> object:
    return args.settings(
        **{
            one.name: getattr(args, one.name)
            for one in fields(args.settings)
            if one.name in args
        }
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tunelake.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        action: Callable[[DataFrame, Namespace], DataFrame],
        settings: type | None = None,
    ) -> ArgumentParser:
        """The plain fields of a settings class become options, and its docstring explains them."""
        name = action.__name__.lstrip("_")
        about = action.__doc__
        command = commands.add_parser(
            name, help=about, description=about, epilog=settings and settings.__doc__
        )
        command.add_argument("input", help="a Parquet file or folder")
        command.add_argument("output", help="a new folder")
        for one in fields(settings) if settings else ():
            if isinstance(one.default, int | float | str):
                option = f"--{one.name.replace('_', '-')}"
                command.add_argument(
                    option,
                    type=type(one.default),
                    default=one.default,
                    help="(%(default)r)",
                )
        command.set_defaults(action=action, settings=settings)
        return command

    add(_filter, RepetitionRules)
    add(_dedup, JoinSettings)
    add(_strip).add_argument(
        "--length", type=int, default=400, help="least bytes of a repeat (%(default)s)"
    )
    add(_sanitise, DisclosurePolicy)
    add(_score, NgramModel).add_argument(
        "--target", required=True, help="a Parquet table of the target's doc_id"
    )
    add(_mix, Mix)
    add(_count).add_argument(
        "--tokenizer",
        required=True,
        help="a byte-level BPE .json or a SentencePiece .model",
    )
    add(_encode).add_argument(
        "--ranks", required=True, help="a file of base64 tokens and their ranks"
    )
    add(_fingerprint)
    add(_chat, ChatTemplate)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = configure_for_text(start_session(f"tunelake-{args.command}"))
    args.action(spark.read.parquet(args.input), args).write.parquet(args.output)


if __name__ == "__main__":
    main()
