"""Find licence notices in texts by templates with optional and replaceable regions.

A template becomes an automaton over words: a place per word, and for each place
the places that may follow.  Optional regions can be passed over; replaceable ones
accept any words, within a stated number.  All templates run side by side through a
text, and sets of places met once are remembered with their successors, so each
word costs one lookup however many templates there are.  A notice is found where all
of its mandatory words stand in order, with nothing else between them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from iterspark.llm.common import read
from iterspark.llm.license_templates import NOTICES, PHRASES

#: Letters A to Z (in lower case), digits and everything outside ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(r"<<(.*?)>>", re.S)
REPLACEABLE = re.compile(r"var;words=(\d+)-(\d+)")
#: Sets of places remembered before a worker starts afresh.
REMEMBERED = 50_000


def words(text: str | None) -> list[bytes]:
    """The words of a text, A to Z in lower case; null has none."""
    return WORD.findall((text or "").encode().lower())


@dataclass
class Automaton:
    """Templates as one automaton; place 0 is before the first word of any template."""

    wanted: list[bytes | None] = field(default_factory=lambda: [None])  # the word at each place, None: any
    following: defaultdict[int, set[int]] = field(default_factory=lambda: defaultdict(set))
    accepts: defaultdict[int, list[int]] = field(default_factory=lambda: defaultdict(list))  # templates that end at a place

    def add(self, template: str, number: int) -> None:
        """Compile a template; its matches are reported as ``number``."""
        ends = {0}  # places from which the next word may come
        mandatory = 0
        before_optional: list[set[int]] = []
        for i, piece in enumerate(MARKUP.split(template)):
            if i % 2 == 0:
                for word in words(piece):
                    ends = {self._place(word, ends)}
                    mandatory += not before_optional
            elif piece.startswith("beginOptional"):
                before_optional.append(ends)
            elif piece == "endOptional" and before_optional:
                ends = ends | before_optional.pop()
            elif found := REPLACEABLE.fullmatch(piece):
                least, most = map(int, found.groups())
                reached = [ends]
                for _ in range(most):
                    reached.append({self._place(None, reached[-1])})
                ends = set().union(*reached[least:])
            else:
                raise ValueError(f"unknown or unpaired markup <<{piece}>>")
        if before_optional or not mandatory:
            raise ValueError("a template needs a mandatory word, and every optional region an end")
        for place in ends:
            self.accepts[place].append(number)

    def _place(self, word: bytes | None, after: set[int]) -> int:
        self.wanted.append(word)
        for place in after:
            self.following[place].add(len(self.wanted) - 1)
        return len(self.wanted) - 1


class Scanner:
    """Runs an automaton through texts, starting a match at every word."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        self.vocabulary = frozenset(word for word in automaton.wanted if word is not None)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[frozenset[int], int] = {frozenset(): 0}
        self.sets: list[frozenset[int]] = [frozenset()]
        self.found: list[list[int]] = [[]]
        self.steps: dict[tuple[int, bytes], int] = {}

    def _step(self, state: int, word: bytes) -> int:
        a = self.automaton
        after = set(a.following[0]).union(*(a.following[place] for place in self.sets[state]))
        places = frozenset(place for place in after if a.wanted[place] is None or a.wanted[place] == word)
        if places not in self.numbers:
            self.numbers[places] = len(self.sets)
            self.sets.append(places)
            self.found.append(sorted({number for place in places for number in a.accepts.get(place, ())}))
        self.steps[state, word] = self.numbers[places]
        return self.numbers[places]

    def matches(self, text: list[bytes]) -> Iterator[tuple[int, int]]:
        """``(template, place of the last word)`` of every match."""
        if len(self.sets) > REMEMBERED:
            self._forget()
        if self.vocabulary.isdisjoint(text):
            return
        state, steps, vocabulary = 0, self.steps, self.vocabulary
        for i, word in enumerate(text):
            if word not in vocabulary:
                if state == 0:
                    continue
                word = b""  # all words that no template names act alike
            following = steps.get((state, word))
            state = self._step(state, word) if following is None else following
            if self.found[state]:
                for number in self.found[state]:
                    yield number, i


SCHEMA = (
    "doc_id {}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def scanned(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES
) -> DataFrame:
    """One row per document of ``docs(doc_id, text)`` with the licences it names.

    ``phrases`` maps plain phrases to labels, ``notices`` are labels with templates.
    ``n_base`` counts the places where a phrase stands, ``first_word`` and ``last_word``
    are the least and greatest of their starts in words; ``base_labels`` come from
    phrases, ``labels`` from notices too.  ``score`` is 1 with a whole notice, 0.5 with
    a phrase only, else 0.

    Null and empty texts have no words and no labels.  Texts are read whole, one batch
    at a time.  Repeated rows each give a row, an empty table gives none; other columns
    are ignored.
    """
    automaton = Automaton()
    for number, template in enumerate([*phrases, *(template for _, template in notices)]):
        automaton.add(template, number)
    names = [*phrases.values(), *(label for label, _ in notices)]
    lengths = [len(words(phrase)) for phrase in phrases]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(automaton)
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                text = words(text)
                starts, base, whole = [], set(), set()
                for number, last in scanner.matches(text):
                    if number < len(lengths):
                        starts.append(last - lengths[number] + 1)
                        base.add(names[number])
                    else:
                        whole.add(names[number])
                rows.append((
                    len(text), len(starts), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(base)), ",".join(sorted(base | whole)), 1.0 if whole else 0.5 if base else 0.0,
                ))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], fields)

    schema = SCHEMA.format(docs.schema["doc_id"].dataType.simpleString())
    fields = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named in all documents."""
    return scanned(read(spark, base_dir, "documents"))
