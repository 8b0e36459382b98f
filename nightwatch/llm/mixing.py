"""Mixing a corpus to target weights: raking token shares, then sampling documents.

Iterative proportional fitting scales the token total of every combination of
source, language and topic until each of the three meets its target shares.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightwatch.llm.text import let, split_words
from nightwatch.session import materialize

#: Class of every value that a target does not name, null included.
OTHER = "other"
#: Part of all tokens that the sample should have.
SIZE = 0.6
ROUNDS = 200
#: Named shares that leave less than this have left nothing: the difference is rounding.
NOTHING_LEFT = 1e-9

#: Topic by the first pattern found in the text; the rest is "prose".
TOPIC_PATTERNS = (
    ("tables", "\\|[^|\\n]+\\|[^|\\n]+\\|"),
    ("licensed", "(?i)licen[sc]e"),
    ("contacts", "[\\w.+-]@[\\w-]+\\.\\w|\\d{3}[-. ]\\d{3,4}"),
)


def text_topic(text: Column, patterns=TOPIC_PATTERNS) -> Column:
    """Topic of a text by the first of ``patterns`` it contains; null and plain texts are "prose"."""
    topic = F.lit("prose")
    for name, pattern in reversed(patterns):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def _classes(column: Column, named: Mapping[str, float]) -> Column:
    return F.when(column.isin(list(named)), column).otherwise(OTHER)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _goals(held: Column, wanted: Mapping[str, float], size: Column) -> Column:
    """Tokens that each class should have in a sample of ``size`` tokens, the named ones first, "other" last.

    ``held`` has the tokens of the same classes.  A class cannot give more than it
    holds; what it lacks is shared out among the others by their shares, so a
    class that is nearly empty changes the sample by no more than its own tokens.
    """
    rest = max(0.0, 1.0 - sum(wanted.values()))
    own = F.try_divide(held[len(wanted)], _total(held)) if rest < NOTHING_LEFT else F.lit(rest)
    named = (1 - own) / max(sum(wanted.values()), NOTHING_LEFT)
    shares = F.array(*[F.lit(float(share)) * named for share in wanted.values()], own)

    def filled(classes: Column) -> Column:
        def level(last: Column) -> Column:
            # The level at which all classes that run out before this one give everything.
            before = F.filter(classes, lambda c: c["full"] < last["full"])
            open_ = F.filter(classes, lambda c: c["full"] >= last["full"])
            return F.try_divide(size - _total(F.transform(before, lambda c: c["held"])), _total(F.transform(open_, lambda c: c["share"])))

        levels = F.transform(classes, lambda c: let(level(c), lambda at: F.when(at <= c["full"], at)))
        return let(F.array_max(levels), lambda at: F.transform(classes, lambda c: F.coalesce(
            F.least(c["held"], at * c["share"]), c["held"])))

    return let(F.zip_with(held, shares, lambda h, share: F.struct(
        h.alias("held"), share.alias("share"), F.coalesce(F.try_divide(h, share), F.lit(float("inf"))).alias("full"))), filled)


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], size: float = SIZE) -> DataFrame:
    """``cells`` (one column per key of ``targets``, and ``tokens``) with ``probability``, the part of its tokens to keep.

    Iterative proportional fitting scales the cells until the kept tokens have
    the target shares in every key and are ``size`` of all tokens.  No cell
    passes what it holds: the others of its class make up for it as far as they
    can.  A value that a target does not name is of class "other", which gets
    what the named shares leave, or keeps the share it has if they leave
    nothing.  The cells, as few as the targets name, are fitted as one array.
    """
    names = list(targets)
    classes = {name: [*targets[name], OTHER] for name in names}
    places = [(F.array_position(F.array(*map(F.lit, classes[name])), F.col(name)) - 1).cast("int").alias(name) for name in names]
    listed = cells.select(F.struct(*places, F.col("tokens").cast("double").alias("tokens")).alias("cell"), F.struct(*names).alias("class"))
    one = listed.agg(F.array_sort(F.collect_list(F.struct("cell", "class"))).alias("listed"))
    one = one.select("listed", F.transform("listed", lambda own: own["cell"]).alias("cells"))

    def held(kept: Column, name: str) -> Column:
        """Kept tokens of each class of ``name``."""
        return F.transform(F.sequence(F.lit(0), F.lit(len(classes[name]) - 1)), lambda place: _total(
            F.zip_with("cells", kept, lambda cell, tokens: F.when(cell[name] == place, tokens).otherwise(0.0))))

    everything = F.transform("cells", lambda cell: cell["tokens"])
    one = one.select("*", *[_goals(held(everything, name), targets[name], size * _total(everything)).alias(f"goal_{name}") for name in names])

    def fitted(kept: Column, _: Column) -> Column:
        for name in names:
            def scaled(now: Column, kept: Column = kept, name: str = name) -> Column:
                return F.zip_with("cells", kept, lambda cell, tokens: F.least(cell["tokens"], F.coalesce(
                    tokens * F.try_divide(F.col(f"goal_{name}")[cell[name]], now[cell[name]]), F.lit(0.0))))

            kept = let(held(kept, name), scaled)
        return kept

    one = one.withColumn("kept", F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), everything, fitted))
    return one.select(F.explode(F.arrays_zip("listed", "kept")).alias("own")).select(
        "own.listed.class.*", F.col("own.listed.cell.tokens").cast("long").alias("tokens"),
        F.coalesce(F.try_divide("own.kept", "own.listed.cell.tokens"), F.lit(1.0)).alias("probability"))


def _with_cells(docs: DataFrame, targets: Mapping[str, Mapping[str, float]], seed: int, doc_id: str, text: str,
                topic: Column | None) -> DataFrame:
    values = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_topic(F.col(text)) if topic is None else topic}
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text))), F.lit(1 << 53)) / (1 << 53)
    return docs.select(
        F.struct("*").alias("document"), F.col(doc_id).alias("doc_id"),
        *[_classes(values[name].cast("string"), targets[name]).alias(name) for name in targets],
        F.size(split_words(F.col(text))).cast("long").alias("n_tokens"), draw.alias("draw"))


def _with_chances(celled: DataFrame, targets: Mapping[str, Mapping[str, float]], size: float) -> DataFrame:
    # One row for each combination of named classes: bounded by the targets.
    cells = celled.groupBy(*targets).agg(F.sum("n_tokens").alias("tokens"))
    chances = materialize(rake(cells, targets, size).drop("tokens"))
    return celled.join(F.broadcast(chances), list(targets)).withColumn("sampled", F.col("draw") < F.col("probability"))


def mix_documents(docs: DataFrame, targets: Mapping[str, Mapping[str, float]], size: float = SIZE, seed: int = 0,
                  doc_id: str = "doc_id", text: str = "text", topic: Column | None = None) -> DataFrame:
    """Every row's calibrated sampling chance: doc_id, source, lang, topic, n_tokens, weight, probability, sampled.

    ``targets`` maps source, lang and topic to wanted token shares; ``size`` is
    the part of all tokens that the sample should have.  The chance comes from
    ``rake``: documents of classes too scarce for their share are all kept, and a
    few documents more or less never change the chances of the others by much.
    ``weight`` is the chance over ``size``: above 1 for what the mixture favours.
    The draw hashes the doc_id (the text, where there is none): reruns, and
    repeated rows, decide alike.
    """
    narrow = materialize(_with_cells(docs, targets, seed, doc_id, text, topic).drop("document"))
    return _with_chances(narrow, targets, size).select(
        "doc_id", *targets, "n_tokens", (F.col("probability") / size).alias("weight"), "probability", "sampled")


def sample_mixture(docs: DataFrame, targets: Mapping[str, Mapping[str, float]], size: float = SIZE, seed: int = 0,
                   doc_id: str = "doc_id", text: str = "text", topic: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that ``mix_documents`` samples."""
    return _with_chances(_with_cells(docs, targets, seed, doc_id, text, topic), targets, size).where("sampled").select("document.*")
