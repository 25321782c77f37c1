"""Cutting CSV text into blocks of whole records, inside a task."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TextIO

from aforo.sources.archives import Entry
from aforo.sources.content import as_text
from aforo.sources.legacy_text import guess_charset

# The delimiters in use, most likely first.
DELIMITERS = ";,\t|"
BLOCK_CHARACTERS = 32 << 10
# A landed file above this size is read by several tasks.
RANGE_BYTES = 8 << 20


class Block(NamedTuple):
    """Consecutive raw records of one CSV source. Block 0 exists even if the source has no record.

    A row without an ``entry_no`` is about a whole file instead: its ``problem``, or its size and digest.
    """

    problem: str | None = None
    entry_no: int | None = None
    entry_name: str | None = None
    n_bytes: int | None = None
    encoding: str | None = None
    has_bom: bool | None = None
    delimiter: str | None = None
    header: str | None = None
    block_no: int = 0
    records_before: int = 0
    records: list[str] | tuple = ()
    damaged_entry: str | None = None
    sha256: str | None = None

    def n_characters(self) -> int:
        return len(self.header or "") + sum(map(len, self.records))

    def headings(self) -> list[str]:
        """The header's fields, unquoted."""
        if self.header is None:
            return []
        delimiter = re.escape(self.delimiter)
        fields = re.findall(
            rf'{delimiter}(?:"((?:[^"]|"")*+)"?)?([^{delimiter}]*)',
            self.delimiter + self.header,
        )
        return [quoted.replace('""', '"') + rest for quoted, rest in fields]


BLOCK_SCHEMA = (
    "problem string, entry_no int, entry_name string, n_bytes bigint, encoding string, has_bom boolean, "
    "delimiter string, header string, block_no bigint, records_before bigint, records array<string>, "
    "damaged_entry string, sha256 string"
)


def most_frequent_delimiter(header: str) -> str:
    """The delimiter that occurs most often in a header, outside quotes."""
    return max(DELIMITERS, key=re.sub(r'"[^"]*"?', "", header).count)


class SplitOptions(NamedTuple):
    """How files are cut into blocks.

    With ``detect_charset``, text that is not Unicode is read in its likeliest character set instead of as Latin-1.
    With ``with_digests``, every file also gives a row with its size and SHA-256. Without ``spread``, only the blocks
    of a large source are shuffled, which suits a caller that is going to shuffle all of them anyway.
    """

    choose_delimiter: Callable[[str], str] = most_frequent_delimiter
    first_entry_only: bool = False
    headers_only: bool = False
    detect_charset: bool = False
    with_digests: bool = False
    spread: bool = True
    block_characters: int = BLOCK_CHARACTERS
    range_bytes: int = RANGE_BYTES


def iter_entry_blocks(entry: Entry, cutting: SplitOptions) -> Iterator[Block]:
    """All blocks of one source."""
    if cutting.detect_charset and entry.facts.encoding == "latin-1":
        with entry.open() as content:
            charset = guess_charset(content, entry.facts.mark).charset
        entry = entry._replace(facts=entry.facts._replace(encoding=charset))
    head = read_header_block(entry, cutting.choose_delimiter)
    if cutting.headers_only or head.header is None:
        yield head
        return
    with as_text(entry.open(), entry.facts) as text:
        yield from iter_numbered_blocks(
            head, iter_record_batches(text, head.delimiter, cutting.block_characters)
        )


def read_header_block(entry: Entry, choose_delimiter: Callable[[str], str]) -> Block:
    """A source's block 0 without its records. Its ``header`` is None if the source has no text."""
    facts = entry.facts
    block = Block(
        None, entry.number, entry.name, facts.n_bytes, facts.encoding, bool(facts.mark)
    )

    def first_record(delimiters: str) -> str | None:
        with as_text(entry.open(), facts) as text:
            return next(iter_record_batches(text, delimiters, 0), [None])[0]

    opening = first_record(DELIMITERS)
    if opening is None:
        return block
    delimiter = choose_delimiter(opening)
    return block._replace(delimiter=delimiter, header=first_record(delimiter))


def iter_numbered_blocks(
    first: Block, batches: Iterable[list[str]], record_no: int = 0
) -> Iterator[Block]:
    """One block per batch, from ``first`` on. The batches begin at ``record_no``, which is 0 for the header."""
    for block_no, batch in enumerate(batches, first.block_no):
        records = batch if record_no else batch[1:]
        yield first._replace(
            block_no=block_no, records_before=max(record_no - 1, 0), records=records
        )
        record_no += len(batch)


def compile_record_pattern(delimiters: str) -> re.Pattern:
    """Matches one record without its line end. Only a record that is still inside quotes can end in one."""
    quoted_field = rf'(?<![^{re.escape(delimiters)}\n])"(?:[^"]++|"")*+"?'
    return re.compile(rf'(?:[^"\r\n]++|{quoted_field}|"|\r(?!\n))++')


def iter_record_batches(
    text: TextIO, delimiters: str, size: int
) -> Iterator[list[str]]:
    """Non-empty lists of whole records, about ``size`` characters each. Empty lines are skipped."""
    record = compile_record_pattern(delimiters)
    unfinished = ""
    while lines := text.read(max(size, len(unfinished))) + text.readline():
        records = record.findall(unfinished + lines)
        unfinished = records.pop() if records and records[-1].endswith("\n") else ""
        if records:
            yield records
    if unfinished:
        yield [unfinished]
