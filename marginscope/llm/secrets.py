"""Scanning for credentials, with a random forest to remove the scanner's false positives.

A permissive pattern finds candidates. A forest, trained on findings that people have labelled,
judges each by its length, character transitions, dictionary coverage, path and neighbouring words.
Finding, describing and scoring are all SQL functions: the fitted trees become literal arrays that
an expression walks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from marginscope.llm.frames import column
from marginscope.operators.sampling import hash_sample
from marginscope.sources.filesystem import join_path
from marginscope.sources.scratch import StagingArea, new_scratch_path

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9_+/-]"
# In a URL or connection string, a further assignment is a candidate of its own.
_UNQUOTED_CHAR_PATTERN = r"(?:(?![?&;,][A-Za-z_][\w.-]{0,63}=[^\s\"']{8})[^\s\"'])"
CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHAR_PATTERN})(?=[^\s\"']{{8}})(?:"
    r"(?<=[=:]\s?[\"'])[^\s\"']++"  # a quoted value that is assigned to something
    rf"|(?<==\s?)(?!=){_UNQUOTED_CHAR_PATTERN}{{8,}}+"  # an unquoted one
    # Prose has colons too, so after one the value must mix letters with digits.
    rf"|(?<=:\s)(?=[^\s\"']*[0-9])(?=[^\s\"']*[A-Za-z]){_UNQUOTED_CHAR_PATTERN}{{8,}}+"
    rf"|(?:(?={_TOKEN_CHAR_PATTERN}*[0-9])(?={_TOKEN_CHAR_PATTERN}*[A-Za-z]){_TOKEN_CHAR_PATTERN}{{8,}}+"  # letters mixed with digits
    rf"|{_TOKEN_CHAR_PATTERN}{{20,}}+)(?:==?(?![\w\"']))?"  # any long token; Base64 padding is part of it
    ")"
)

# Common words of identifiers and placeholders. Generated credentials hardly contain them.
DICTIONARY = tuple("""
    access account add address admin and api app application auth base bucket build cache change
    check class client code config connection content context count create data database default
    delete demo dev document dummy email enter env error event example factory fake field file for
    format from function get group handler hash header here host image index info input insert item
    key list load local login main manager message method mock model module name new none not null
    number object option output page pass password path placeholder private process product project
    public query read redacted release remove replace report request resource response result sample
    secret server service session set setting source state status store string table temp test text
    the this time todo token type update url user util value version view with word write your
    """.split())

CONTEXT_CHARACTERS = 48
NEIGHBOUR_WORDS = 3

_NODE_SCHEMA = "feature int, cut double, low int, high int, value double"


@dataclass(frozen=True)
class SecretForest:
    """A fitted forest. In ``nodes``, a leaf is a node whose children are itself."""

    nodes: tuple[dict, ...]
    roots: tuple[int, ...]
    depth: int
    cues: tuple[str, ...]
    dictionary: tuple[str, ...]

    def score(self) -> Column:
        """The trees' mean vote on the columns ``candidate``, ``before``, ``after`` and ``path``."""
        nodes = from_json(lit(json.dumps(self.nodes)), f"array<struct<{_NODE_SCHEMA}>>")

        def vote(features: Column) -> Column:
            def descend(at: Column, _: Column) -> Column:
                goes_low = features[nodes[at]["feature"]] <= nodes[at]["cut"]
                return when(goes_low, nodes[at]["low"]).otherwise(nodes[at]["high"])

            def add_tree(total: Column, root: Column) -> Column:
                leaf = aggregate(array_repeat(lit(0), self.depth), root, descend)
                return total + nodes[leaf]["value"]

            return aggregate(lit(list(self.roots)), lit(0.0), add_tree) / len(
                self.roots
            )

        return transform(array(_extract_features(self.cues, self.dictionary)), vote)[0]


def find_candidates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "path",
) -> DataFrame:
    """Every string that might be a credential, from whole texts of any length.

    Gives ``doc_id``, ``path``, ``start`` and ``end`` (code points from 0, end excluded),
    ``candidate``, and the text ``before`` and ``after`` it, as far as the next candidate. Null and
    empty texts have no candidates; null ids and paths are carried along. Repeated rows report
    their candidates once. Other columns are ignored.
    """
    text = column(text_col)
    scanned = docs.select(
        column(id_col).alias("doc_id"),
        column(path_col).cast("string").alias("path"),
        text.alias("text"),
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0).alias("found"),
    )
    cut = scanned.withColumns(
        {
            "version": xxhash64("text"),
            "gaps": when(size("found") > 0, split("text", CANDIDATE_PATTERN)),
        }
    )
    pieces = arrays_zip(
        "found", "gaps", expr("slice(gaps, 2, size(found))").alias("next")
    )
    document = ("doc_id", "path", "version")
    found = (
        cut.select(*document, posexplode(pieces).alias("ordinal", "piece"))
        .where("piece.found IS NOT NULL")
        .selectExpr(
            *document,
            "ordinal",
            "piece.found AS candidate",
            "length(piece.gaps) + length(piece.found) AS advance",
            f"right(piece.gaps, {CONTEXT_CHARACTERS}) AS before",
            f"left(piece.next, {CONTEXT_CHARACTERS}) AS after",
        )
    )
    end = F.sum("advance").over(Window.partitionBy(*document).orderBy("ordinal"))
    span = (end - F.length("candidate")).alias("start"), end.alias("end")
    return found.distinct().select(
        "doc_id", "path", *span, "candidate", "before", "after"
    )


def fit_secret_forest(
    findings: DataFrame,
    label_col: str = "is_secret",
    sample_rows: int = 20_000,
    trees: int = 24,
    depth: int = 9,
    cue_count: int = 96,
    dictionary: Sequence[str] = DICTIONARY,
) -> SecretForest:
    """Train on at most ``sample_rows`` labelled rows of :func:`find_candidates`.

    The ``cue_count`` commonest path parts and neighbouring words of that sample become features.
    Rows without a label or candidate are left out, and repeated rows count each time. Without any
    row nothing is known to be harmless, so the forest gives 1 for every candidate.
    """
    label = column(label_col).cast("boolean").cast("double").alias("label")
    labelled = findings.select("candidate", "before", "after", "path", label)
    with StagingArea() as scratch:
        usable = scratch.store(labelled).dropna(subset=["candidate", "label"])
        sample, rows = scratch.store_counting(hash_sample(usable, sample_rows))
        if not rows:
            return SecretForest((_leaf_node(0, 1.0),), (0,), 0, (), tuple(dictionary))
        counts = sample.select(
            explode(array_distinct(_context_tokens())).alias("cue")
        ).groupBy("cue")
        commonest = counts.count().orderBy(desc("count"), "cue").limit(cue_count)
        cues = tuple(row.cue for row in commonest.collect())
        described = scratch.store(
            sample.select(_extract_features(cues, dictionary).alias("x"), "label")
        )
        # On labels of 0 and 1, variance splits as Gini impurity does, and a leaf is a probability.
        learner = RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=0)
        model = learner.fit(described.withColumn("features", array_to_vector("x")))
    folder = new_scratch_path(findings.sparkSession, "forest")
    model.save(folder)
    nodes, roots = _flatten_forest(
        findings.sparkSession.read.parquet(join_path(folder, "data"))
    )
    return SecretForest(nodes, roots, depth, cues, tuple(dictionary))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "path",
) -> DataFrame:
    """The rows of :func:`find_candidates` with a ``score`` from 0 to 1, and ``is_secret``.

    A score equal to ``threshold`` counts as a secret. An empty table gives no rows.
    """
    scored = find_candidates(docs, id_col, text_col, path_col).withColumn(
        "score", forest.score()
    )
    return scored.withColumn("is_secret", col("score") >= threshold)


def _extract_features(cues: Sequence[str], dictionary: Sequence[str]) -> Column:
    candidate = col("candidate")
    length = greatest(F.length(candidate), lit(1))

    def share(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    words = sorted(
        {word.lower() for word in dictionary}, key=lambda word: (-len(word), word)
    )
    uncovered = regexp_replace(lower(candidate), "|".join(map(re.escape, words)), "")
    shape = array(
        length.cast("double"),
        share("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),  # changes of character class
        share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        share("[a-z](?=[A-Z])"),
        share(r"(.)(?=\1)"),
        share("[0-9]"),
        share("[A-Z]"),
        share("[^a-zA-Z0-9]"),
        1 - F.length(uncovered) / length,
    )
    known = from_json(lit(json.dumps(list(cues))), "array<string>")

    def flags(present: Column) -> Column:
        return transform(known, lambda cue: array_contains(present, cue).cast("double"))

    return concat(shape, transform(array(_context_tokens()), flags)[0])


def _context_tokens() -> Column:
    """The parts of the path and the nearest words on both sides, each marked with its place."""

    def words(source: str) -> Column:
        return regexp_extract_all(lower(coalesce(source, lit(""))), lit(r"\p{L}+"), 0)

    def marked(place: str, found: Column) -> Column:
        return transform(found, lambda word: concat(lit(f"{place}:"), word))

    return concat(
        marked("path", words("path")),
        marked("before", F.slice(reverse(words("before")), 1, NEIGHBOUR_WORDS)),
        marked("after", F.slice(words("after"), 1, NEIGHBOUR_WORDS)),
    )


def _flatten_forest(saved: DataFrame) -> tuple[tuple[dict, ...], tuple[int, ...]]:
    """All nodes of a saved forest in one list, and where its trees start."""
    rows = saved.select("treeID", "nodeData.*").collect()
    place = {(row.treeID, row.id): position for position, row in enumerate(rows)}
    nodes = [_leaf_node(position, row.prediction) for position, row in enumerate(rows)]
    for node, row in zip(nodes, rows):
        if row.leftChild >= 0:
            node.update(
                feature=row.split.featureIndex,
                cut=row.split.leftCategoriesOrThreshold[0],
                low=place[row.treeID, row.leftChild],
                high=place[row.treeID, row.rightChild],
            )
    return tuple(nodes), tuple(
        position for (_, node), position in place.items() if node == 0
    )


def _leaf_node(position: int, value: float) -> dict:
    return {"feature": 0, "cut": 0.0, "low": position, "high": position, "value": value}
