"""Pseudonymise personal data (PII) with keyed surrogates, using only built-in Spark functions.

Email, street and IP addresses, phone, card, bank account and national ID numbers, credentials and
person names are replaced with synthetic values of the same type, format, script and gender, so the
text still reads naturally. Entities map one-to-one to surrogates across the corpus. Surrogates never
match a value detected in the corpus, except for common given names, which are permuted.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.llm import pii_entities as entities
from txmetrics.llm import pii_surrogates as surrogates
from txmetrics.llm.frames import (
    restore_input_columns,
    pack_input_columns,
    sanitise_text,
)
from txmetrics.operators.lookup import join_lookup

# The "Secret" suffix makes Spark redact this config value in its logs.
SECRET_KEY_CONF = "spark.txmetrics.surrogateSecret"
# For demos only: anyone who knows the key can test guessed values against the surrogates.
DEFAULT_DEMO_KEY = "txmetrics-trial"

_ENTITY_KEYS = ["kind", "identity"]


def replace_personal_data(
    documents: DataFrame,
    key: str | None = None,
    given_names: entities.GivenNames = entities.GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in `text` and add `entities`, the kind of each replacement in order of occurrence.

    The key defaults to the session's `SECRET_KEY_CONF`, falling back to `DEFAULT_DEMO_KEY`.
    Surrogates are deterministic for a given key and corpus. Query plans contain material derived
    from the key, so treat event logs as equally sensitive.

    Null, empty and PII-free texts are unchanged. Duplicate rows are rewritten identically and no id
    column is required. An existing `entities` column is overwritten, and other columns pass
    through. Texts are searched for PII once, and are only shuffled if the edits are too large to
    broadcast.
    """
    key = key or documents.sparkSession.conf.get(SECRET_KEY_CONF, DEFAULT_DEMO_KEY)
    texts = pack_input_columns(
        documents, "text", F.sha2(sanitise_text(), 256).alias("digest")
    )
    mentions = scratch.store(_extract_mentions(texts, given_names), "mentions")
    surrogate_lookup = assign_surrogates(
        mentions.select(_ENTITY_KEYS).distinct(), key, given_names
    )

    new_value = surrogates.apply_original_format(
        F.col("kind"), F.col("value"), F.col("surrogate")
    )
    edit = F.struct("place", "kind", F.concat("lead", new_value).alias("replacement"))
    edits = (
        join_lookup(mentions, surrogate_lookup, _ENTITY_KEYS)
        .groupBy("digest")
        .agg(
            F.max("people").alias("people"),
            F.sort_array(F.collect_list(edit)).alias("edits"),
        )
    )
    segments = F.split(sanitise_text(), entities.mention_pattern(F.col("people")))
    rewritten = surrogates.interleave(segments, F.col("edits.replacement"))
    return restore_input_columns(
        join_lookup(texts, edits, ["digest"], "left"),
        {
            "text": F.when(F.col("edits").isNull(), F.col("text")).otherwise(rewritten),
            "entities": F.coalesce("edits.kind", F.array()),
        },
    )


def assign_surrogates(
    distinct_entities: DataFrame,
    key: str,
    given_names: entities.GivenNames = entities.GIVEN_NAMES,
) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (kind, identity).

    A candidate is rejected if it matches a real value, is already assigned, or was also generated
    for an identity that sorts earlier. Rejected entities are retried until all have a surrogate.
    """
    kind, identity = F.col("kind"), F.col("identity")
    name_mapping = surrogates.build_given_name_mapping(given_names, key)
    old_names, new_names = (
        F.lit(list(names)).cast("array<string>")
        for names in (name_mapping, name_mapping.values())
    )
    mapped_name = F.when(
        kind == "name",
        F.try_element_at(F.map_from_arrays(old_names, new_names), identity),
    )
    distinct_entities = scratch.checkpoint(
        distinct_entities.withColumn("surrogate", mapped_name)
    )

    assignments = [distinct_entities.filter(F.col("surrogate").isNotNull())]
    pending = distinct_entities.filter(F.col("surrogate").isNull()).select(_ENTITY_KEYS)
    reserved = distinct_entities.select("kind", identity.alias("surrogate"))
    is_available = F.bool_and(
        identity.isNotNull() & ~F.col("surrogate").isin(*name_mapping)
    )
    for attempt in count():
        seed = surrogates.keyed_seed(
            key, F.concat_ws(":", F.lit(attempt), kind, identity)
        )
        candidate = surrogates.generate_surrogate(
            kind, identity, F.col("seed"), attempt
        )
        candidates = pending.withColumn("seed", seed).select(
            *_ENTITY_KEYS, candidate.alias("surrogate")
        )
        accepted = scratch.checkpoint(
            candidates.unionByName(reserved, allowMissingColumns=True)
            .groupBy("kind", "surrogate")
            .agg(F.min(identity).alias("identity"), is_available.alias("free"))
            .filter("free")
            .drop("free")
        )
        assignments.append(accepted)
        pending = scratch.checkpoint(pending.join(accepted, _ENTITY_KEYS, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        reserved = reserved.union(accepted.select("kind", "surrogate"))


def _extract_mentions(texts: DataFrame, given_names: entities.GivenNames) -> DataFrame:
    """Return one row per mention in each distinct text, with `people` set only on the first."""
    exploded_mentions = F.posexplode(
        entities.extract_mentions(sanitise_text(), F.col("people"))
    )
    mention = F.col("mention")
    kind = F.col("entity.kind")
    value = F.col("entity.value")
    return (
        texts.withColumn(
            "people", entities.extract_person_names(sanitise_text(), given_names)
        )
        .select("digest", "people", exploded_mentions.alias("place", "mention"))
        .withColumn("people", F.when(F.col("place") == 0, F.col("people")))
        .distinct()
        .withColumn("entity", entities.classify_mention(mention))
        .select(
            "digest",
            "people",
            "place",
            "entity.*",
            F.left(mention, F.length(mention) - F.length(value)).alias("lead"),
            surrogates.canonical_identity(kind, value).alias("identity"),
        )
    )
