"""Toxicity scores from a weighted finite-state pattern grammar.

A text is read clause by clause.  Every word becomes a symbol, such as insult,
violence, person, negation or report.  Small transducers run over the symbols and
mark what they find: words after a negation, inside reported speech or after
somebody is addressed, and threats.  Violence alone is no threat: the speaker must
intend it, or command it, and a person must be its object.  The transducers are
composed into one machine, so a clause is read once.  A document's score depends on
the matched clauses and their marks, not on isolated words.

Function words and common insults are given.  More insults and their weights are
learned as word stems from labelled documents, and so is the weight of each kind
of clause.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.joins import broadcast_if_small
from starmart.session import checkpoint_root
from starmart.sources.tables import read_table

#: Words that the grammar knows without training: English, German, French, Spanish.
GIVEN_WORDS = {
    "insult": "idiot idiots moron morons stupid scum loser losers pathetic worthless disgusting "
    "trottel arschloch dummkopf abschaum connard imbécile salaud ordure imbécil estúpido escoria",
    # Done to people; "beat" is left out, since it mostly means to win.
    "violence": "kill hurt stab strangle murder töten umbringen erwürgen tuer égorger matar apuñalar",
    # Done to things as well, so a command alone ("burn them in the stove") says nothing.
    "harm": "destroy burn hit verletzen schlagen frapper brûler golpear quemar",
    "person": "you them him her dich euch ihn te toi vous os",
    "target": "your you're they he she du ihr sie tu ils tú usted ustedes ellos",
    "speaker": "i we i'm we're",
    "future": "will going gonna",
    "intention": "i'll we'll werde vais voy vamos",
    "negation": "not never no isn't aren't don't nicht nie kein keine pas jamais non nunca jamás",
    "report": "said says wrote called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
CLAUSE = re.compile(r"[^.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
STEM_LENGTHS = range(4, 11)
GIVEN_WEIGHT = 3.0
KINDS = ("plain insult", "aimed insult", "denied", "reported", "threat")
REMEMBERED = 500_000


@dataclass(frozen=True)
class Transducer:
    """Marks what follows a trigger: for ``scope`` symbols, or to the end of the clause when None."""

    triggers: tuple[str, ...]
    mark: str
    scope: int | None
    start = 0

    def step(self, state: int, symbol: str) -> tuple[int, str | None]:
        """The next state, and the mark of this symbol if it is in scope."""
        if symbol in self.triggers:
            return (-1 if self.scope is None else self.scope), None
        return (state if state <= 0 else state - 1), (self.mark if state else None)


class Intent(NamedTuple):
    """What a clause has said so far, as far as a threat depends on it."""

    before: str = ""
    speaker: int = 0
    intention: int = 0
    whom: bool = False
    pending: bool = False


class ThreatTransducer:
    """Marks the word that completes a threat.

    It takes an intention of the speaker ("I will", "voy a") shortly before the
    violence, or a clause that begins with the violence as a command, and a person
    beside it: "kill you", "dich töten", "te voy a matar".
    """

    start = Intent()
    reach = 5

    def step(self, state: Intent, symbol: str) -> tuple[Intent, str | None]:
        intends = symbol == "intention" or (symbol == "future" and state.speaker > 0)
        violent = symbol == "violence" or symbol == "harm"
        meant = violent and state.intention > 0
        complete = (state.pending and symbol == "person") or (meant and (state.whom or state.before == "person"))
        after = Intent(
            before=symbol,
            speaker=3 if symbol == "speaker" else max(state.speaker - 1, 0),
            intention=self.reach if intends else max(state.intention - 1, 0),
            whom=state.before == "person" if intends else state.whom,
            pending=meant or (symbol == "violence" and not state.before),
        )
        return after, "threat" if complete else None


GRAMMAR = (
    Transducer(("report",), "reported", None), Transducer(("negation",), "denied", 3),
    Transducer(("target", "person"), "aimed", None), ThreatTransducer(),
)


class ComposedGrammar:
    """The product of the transducers, built state by state as clauses need it."""

    def __init__(self, parts: tuple[Transducer | ThreatTransducer, ...] = GRAMMAR):
        self._parts = parts
        self._moves: dict[tuple, tuple] = {}

    def kinds(self, symbols: list[str]) -> Iterator[tuple[int, int]]:
        """(position, index into KINDS) of every insult and threat of a clause."""
        state = tuple(part.start for part in self._parts)
        for position, symbol in enumerate(symbols):
            move = self._moves.get((state, symbol))
            if move is None:
                steps = [part.step(s, symbol) for part, s in zip(self._parts, state, strict=True)]
                move = self._moves[state, symbol] = tuple(s for s, _ in steps), self._kind(symbol, [mark for _, mark in steps])
            state, kind = move
            if kind is not None:
                yield position, kind

    @staticmethod
    def _kind(symbol: str, marks: list[str | None]) -> int | None:
        if symbol != "insult" and "threat" not in marks:
            return None
        for mark in ("reported", "denied", "threat"):
            if mark in marks:
                return KINDS.index(mark)
        return KINDS.index("aimed insult" if "aimed" in marks else "plain insult")


class Lexicon(dict):
    """word -> (symbol, weight), found by the word itself or its longest known stem."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self._stems = stems
        self._given = {word: (symbol, GIVEN_WEIGHT) for symbol, words in GIVEN_WORDS.items() for word in words.split()}

    def __missing__(self, word: str) -> tuple[str, float]:
        found = self._given.get(word, ("other", 0.0))
        if found[0] in ("other", "insult"):
            for size in range(min(len(word), STEM_LENGTHS[-1]), STEM_LENGTHS[0] - 1, -1):
                if word[:size] in self._stems:
                    found = "insult", self._stems[word[:size]]
                    break
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found


def clause_features(text: str, lexicon: Lexicon, grammar: ComposedGrammar) -> list[float]:
    """For each of KINDS, the log of one plus the weights of the clauses that match, each at its strongest word."""
    totals = [0.0] * len(KINDS)
    for clause in CLAUSE.finditer(text.lower()):
        entries = list(map(lexicon.__getitem__, WORD.findall(clause[0])))
        if any(symbol in ("insult", "violence", "harm") for symbol, _ in entries):
            best = [0.0] * len(KINDS)
            for position, kind in grammar.kinds([symbol for symbol, _ in entries]):
                best[kind] = max(best[kind], entries[position][1])
            totals = [a + b for a, b in zip(totals, best, strict=True)]
    return np.log1p(totals).tolist()


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult stems with their weights, and the weights of KINDS with a constant first."""

    stems: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-3.0, 3.0, 4.0, 1.0, 1.0, 3.0)

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(id, score) for every row: the probability that the whole text is toxic.

        Null and empty texts match no clause and get the lowest score.  Repeated
        rows and null ids come back as they are.
        """
        id_type = docs.schema[id_col].dataType.simpleString()
        found = _with_features(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), self.stems, f"id {id_type}")
        constant, *weights = self.coefficients
        logit = F.lit(constant)
        for k, weight in enumerate(weights):
            logit += F.col("features")[k] * weight
        return found.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-logit))).alias("score"))


def _with_features(rows: DataFrame, stems: dict[str, float], kept: str) -> DataFrame:
    """``rows`` with their text replaced by its clause features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, grammar = Lexicon(stems), ComposedGrammar()
        for batch in batches:
            features = [clause_features(text.as_py() or "", lexicon, grammar) for text in batch.column("text")]
            yield batch.drop_columns(["text"]).append_column("features", pa.array(features, pa.list_(pa.float64())))

    return rows.mapInArrow(run, f"{kept}, features array<double>")


def _stems(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return {word[:size] for word in words for size in STEM_LENGTHS if len(word) >= size}


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents per stem, added up for each batch."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update(_stems(text.as_py() or ""))
        names = list(counts[1])
        yield pa.record_batch({"stem": pa.array(names, pa.string()), "toxic": pa.array([counts[1][s] for s in names], pa.int64()), "clean": pa.array([0] * len(names), pa.int64())})
        names = list(counts[0])
        yield pa.record_batch({"stem": pa.array(names, pa.string()), "toxic": pa.array([0] * len(names), pa.int64()), "clean": pa.array([counts[0][s] for s in names], pa.int64())})


def _stems_present(stems: list[str]):
    places = {stem: k for k, stem in enumerate(stems)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(places[s] for s in _stems(text.as_py() or "") if s in places) for text in batch.column("text")]
            yield pa.record_batch({"present": pa.array(found, pa.list_(pa.int32()))})

    return run


def _covering_stems(documents: list[list[int]], cost: np.ndarray, least: float) -> list[int]:
    """Stems that explain toxic documents, strongest first; ``cost`` counts against each.

    Each choice halves the weight of the documents it explains, so stems that
    only accompany an insult (as in copies of one text) are not chosen.
    """
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    stem = np.array([s for d in documents for s in d], np.int64)
    weight, chosen = np.ones(len(documents)), []
    while len(stem):
        gain = np.bincount(stem, weight[owner], len(cost)) - cost
        gain[chosen] = 0
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen.append(best)
        weight[owner[stem == best]] *= 0.5
    return chosen


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.05, steps: int = 30) -> np.ndarray:
    """Coefficients by Newton's method, a constant first."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        penalty = ridge * np.append(0.001, np.ones(len(w) - 1))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), x.T @ (p - labels) + penalty * w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = 20_000) -> ToxicityModel:
    """A model learned from at most ``sample`` labelled documents, drawn by a hash of their id.

    Every stem that enough toxic documents hold is considered; the bound on documents
    bounds their number.  Labels other than 0 and 1 are
    ignored.  Without documents of both labels, the given words and weights are
    the model.  If no labelled document holds a threat, one threat alone scores as
    it does there.
    """
    checkpoint_root(docs.sparkSession)
    drawn = (
        labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col)).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(sample)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = texts.join(F.broadcast(drawn), "id").select("toxic", "text").checkpoint()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    odds = F.log((F.col("toxic") + 0.5) / sizes[1]) - F.log((F.col("clean") + 0.5) / sizes[0])
    cost = F.col("clean") * (3.0 * sizes[1] / sizes[0])
    least = max(3, sizes[1] // 500)
    found = (
        known.mapInArrow(_stem_counts, "stem string, toxic long, clean long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("odds", odds).filter((F.col("toxic") >= least) & (F.col("odds") > 2))
        .withColumn("cost", cost)
        .orderBy(F.desc(F.col("toxic") - F.col("cost")), F.length("stem"), "stem").collect()
    )
    documents = [r["present"] for r in known.filter("toxic = 1").select("text").mapInArrow(_stems_present([r["stem"] for r in found]), "present array<int>").collect()]
    chosen = _covering_stems(documents, np.array([r["cost"] for r in found], float), least)
    stems = {found[k]["stem"]: min(6.0, found[k]["odds"]) for k in chosen}
    rows = _with_features(known, stems, "toxic int").collect()
    features = np.array([r["features"] for r in rows])
    fitted = _logistic(features, np.array([r["toxic"] for r in rows], float))
    threat = KINDS.index("threat")
    if not features[:, threat].any():
        given = ToxicityModel().coefficients
        fitted[threat + 1] = given[threat + 1] + (given[0] - fitted[0]) / np.log1p(GIVEN_WEIGHT)
    return ToxicityModel(stems, tuple(map(float, fitted)))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document, learned from the labels of the other four fifths."""
    model = fit_toxicity(docs, labels.filter(~held_out()))
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``least``, with all their columns."""
    # The caller's columns travel as one, so that no name can clash.
    keyed = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("_row"), F.col(text_col).alias("_text"), F.struct("*").alias("_columns"))
    rejected = model.score(keyed, "_row", "_text").filter(F.col("score") >= least).select("_row").distinct()
    return keyed.join(broadcast_if_small(rejected), "_row", "left_anti").select("_columns.*")


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the fifth that the model has not learned from marked."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
