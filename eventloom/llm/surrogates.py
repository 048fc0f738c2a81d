"""Replacing personal data with consistent stand-ins, with built-in functions only."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from eventloom.frames import union_by_name
from eventloom.llm import entities
from eventloom.llm.entities import GIVEN_NAMES, GivenNames
from eventloom.llm.lookalikes import generate_surrogate, surrogate_given_name
from eventloom.operators.joins import lookup_join
from eventloom.sources.scratch import materialize

# After so many collisions in a row, a form is taken to be crowded and grows by a character.
ATTEMPTS_PER_LENGTH = 4


def build_surrogate_table(
    found: DataFrame, key: bytes, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """One `surrogate` for each distinct `kind` and `identity` that was found.

    No two entities get the same, and none gets an identity that occurs in `found`. Entities that
    collide draw again until all are settled, the smaller identity first. Given names are the
    exception: they come from a closed list, so they trade places within their gender and script.
    """
    distinct = materialize(found.select("kind", "identity").distinct(), "entities")
    is_given = col("kind") == "given_name"
    swapped = surrogate_given_name(col("identity"), key, given_names)
    settled = distinct.where(is_given).withColumn("surrogate", swapped)
    waiting = distinct.where(~is_given)
    # Values that are taken come without a kind, so they stand first among the claims to them.
    is_first = (
        row_number().over(Window.partitionBy("surrogate").orderBy("kind", "identity"))
        == 1
    )
    for attempt in count():
        if waiting.isEmpty():
            return settled
        extra = attempt // ATTEMPTS_PER_LENGTH
        drawn = generate_surrogate(col("kind"), col("identity"), key, attempt, extra)
        claims = union_by_name(
            waiting.withColumn("surrogate", drawn),
            settled.select("surrogate"),
            distinct.select(col("identity").alias("surrogate")),
        )
        judged = materialize(
            claims.withColumn("won", is_first).dropna(subset="kind"), "surrogates"
        )
        settled = union_by_name(settled, judged.where("won").drop("won"))
        waiting = judged.where(~col("won")).select("kind", "identity")


def _extract_mentions(
    texts: DataFrame, text: Column, given_names: GivenNames
) -> DataFrame:
    """Each mention with its `source` text, its `place` among the mentions there, and its entity.

    The first mention of a text also carries the text's `names`.
    """
    found = regexp_extract_all("text", entities.mention_pattern(col("names")), lit(0))
    # Passing the names through a generator keeps them from being worked out once for each use.
    names = explode(array(entities.extract_name_words(text, given_names)))
    return (
        texts.select("source", text.alias("text"), names.alias("names"))
        .select("source", "names", posexplode(found).alias("place", "mention"))
        .withColumn("names", when(col("place") == 0, col("names")))
        .withColumn("kind", entities.classify_mention(col("mention"), given_names))
        .withColumn("identity", entities.normalize_mention(col("mention"), col("kind")))
    )


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    given_names: GivenNames = GIVEN_NAMES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace names, email and IP addresses, and phone, card, bank and social security numbers.

    Every row comes back, with the new text and `replaced`, the kinds of its mentions in order,
    which replaces a column of that name. An entity gets the same stand-in in every text and however
    it is written, in the case and layout of each mention; see `surrogate_table`. A name that a text
    gives in full, or with a title, is also replaced where one of its words stands alone there.
    A text without mentions is unchanged, a null text stays null, and ids may be null or repeated.

    Whoever has `key` can test guesses at the originals. It is part of the query plan, so event
    logs need the same care as the key.
    """
    text = col("row")[text_column]
    source = sha2(concat_ws(":", col(id_column).cast("string"), text_column), 256)
    rows = docs.select(unhex(source).alias("source"), struct("*").alias("row"))
    mentions = materialize(_extract_mentions(rows, text, given_names), "mentions")
    entity = {"entity": concat_ws(":", "kind", "identity")}
    table = build_surrogate_table(mentions, key, given_names).withColumns(entity)

    written = entities.format_like_mention(
        *map(col, ("mention", "kind", "identity", "surrogate"))
    )
    edits = materialize(
        lookup_join(
            mentions.withColumns(entity), table.select("entity", "surrogate"), "entity"
        )
        .select(
            "source",
            "names",
            struct("place", "kind", written.alias("new")).alias("edit"),
        )
        .groupBy("source")
        .agg(
            sort_array(collect_set("edit")).alias("edits"),
            F.max("names").alias("names"),
        ),
        "edits",
    )
    gaps = split(text, entities.mention_pattern(col("names")))
    woven = zip_with(gaps, "edits.new", lambda gap, new: concat_ws("", gap, new))
    rewritten = (
        col("row")
        .withField(
            text_column, when(isnull("edits"), text).otherwise(array_join(woven, ""))
        )
        .withField("replaced", coalesce("edits.kind", array()))
    )
    return (
        lookup_join(rows, edits, "source")
        .select(rewritten.alias("row"))
        .select("row.*")
    )
