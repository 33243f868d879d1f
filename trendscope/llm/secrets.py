"""Secret scans: candidate strings, judged by a random forest.

Any long token with a digit is a candidate, and so are known key formats anywhere in the
text and whatever is assigned to the name of a credential. The forest removes false positives by the
token's length, its character transitions, how much of it dictionary words cover, whether
it looks like a path or an address, and the words next to it. It learns from labelled
findings, which strict rules for well-known formats can provide.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.llm.storage import materialize

MIN_LENGTH = 12
#: Labelled findings used for fitting, at most. They are drawn by a hash of the value.
MAX_FINDINGS = 20_000
REPLACEMENT = "[SECRET]"

#: Names that credentials are assigned to.
CREDENTIAL_NAMES = "password|passwd|pwd|passphrase|secret|token|apikey|api_key|api-key|access_key|auth|bearer|credential"
#: Formats of widely used access keys.
KEY_FORMATS = (
    r"(?:AKIA|ASIA)[0-9A-Z]{16}", r"gh[pousr]_[0-9A-Za-z]{36}", r"xox[abprs]-[0-9A-Za-z-]{10,}",
    r"AIza[0-9A-Za-z_-]{35}", r"[sr]k_(?:live|test)_[0-9A-Za-z]{16,}", r"eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]*",
)
#: A known key that is not part of a longer string.
KEY = rf"(?<![0-9A-Za-z])(?:{'|'.join(KEY_FORMATS)})(?![0-9A-Za-z])"
#: The name of a credential, and what is assigned to it: in quotes, or up to a separator.
ASSIGNMENT = (
    rf"(?i)(?<![\w-])[\w-]*(?:{CREDENTIAL_NAMES})(?:[_-]?(?:key|token|value))?[\"']?\s*(?:=>|:=|[=:])\s*"
    r"(?:\"[^\"\n]+\"|'[^'\n]+'|[^\s\"'&,;<>(){}\[\]]+)"
)
#: What stands for a missing or a later value.
NO_VALUES = r"(?i)(?:none|null|nil|true|false|undefined|required|optional|string|str|\$.*|%.*%|<.*>|\*+|x+|\.+)"
#: Formats of long strings that are no secrets: mail and web addresses, numbers, dates, ids.
HARMLESS_FORMATS = (
    r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+", r"(?:https?://|www\.).*", r"[\d.,:/()+-]+",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[\w-]+(?:\.[\w-]+)*\.(?:com|org|net|html?|php|jpe?g|png|pdf)",
)
#: Words common in paths, addresses and identifiers.
DICTIONARY = (
    "admin", "and", "api", "article", "archive", "blog", "com", "content", "data", "example", "file", "for", "html",
    "http", "https", "image", "index", "item", "mail", "main", "net", "news", "org", "page", "photo", "php", "post",
    "test", "the", "ing", "ion", "upload", "user", "version", "web", "www",
)

FEATURES = (
    "length", "transitions", "digits", "capitals", "distinct", "hexadecimal", "dictionary", "slashes", "dots", "at_sign",
    "assigned", "named_before", "word_before", "word_after",
)


def find_candidates(documents: DataFrame) -> DataFrame:
    """Every candidate with its neighbours: doc_id, token, before (two words), after and value.

    A token is text between white space; it may hold an assignment such as `key=value`.
    Keys and assigned values inside a token or in quotes are candidates of their own, in
    place of the token around them.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tokens = (
        texts.select("doc_id", F.split("text", r"\s+").alias("words"))
        .select(
            "doc_id",
            F.explode(
                F.expr(
                    f"""filter(transform(words, (w, i) ->
                        if(length(w) >= {MIN_LENGTH} and w rlike '[0-9]', struct(
                            w as token,
                            concat_ws(' ', get(words, i - 2), get(words, i - 1)) as before,
                            coalesce(get(words, i + 1), '') as after
                        ), null)), c -> c is not null)"""
                )
            ).alias("c"),
        )
        .select("doc_id", "c.*")
        .withColumn("value", F.regexp_extract("token", r"^(?:[\w-]+[=:])?[^\w/+]*(.*?)[^\w/+=]*$", 1))
        .where(F.length("value") >= MIN_LENGTH)
        .where(~F.col("value").rlike(ASSIGNMENT) & (~F.col("value").rlike(KEY) | _format(KEY_FORMATS)))
    )
    none = F.lit("")
    keys = texts.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(KEY), F.lit(0))).alias("token"))
    keys = keys.select("doc_id", "token", none.alias("before"), none.alias("after"), F.col("token").alias("value"))
    parts = r"^([\w-]+)[\"']?\s*(?:=>|:=|[=:])\s*[\"']?(.*?)[\"']?$"
    assigned = texts.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(ASSIGNMENT), F.lit(0))).alias("found"))
    assigned = assigned.select(
        "doc_id", F.regexp_extract("found", parts, 1).alias("name"), F.regexp_extract("found", parts, 2).alias("value")
    ).where(~F.col("value").rlike(f"^{NO_VALUES}$") & (F.col("value") != ""))
    assigned = assigned.select(
        "doc_id", F.concat("name", F.lit("="), "value").alias("token"), none.alias("before"), none.alias("after"), "value"
    )
    return tokens.unionByName(keys).unionByName(assigned)


def with_features(candidates: DataFrame) -> DataFrame:
    """Adds the FEATURES columns; all are shares, flags or lengths."""
    value = F.col("value")
    length = F.length(value)
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    words = "|".join(sorted(DICTIONARY, key=lambda w: (-len(w), w)))
    flag = lambda condition: condition.cast("double")
    named = lambda text: flag(F.lower(text).rlike(f"(?:{CREDENTIAL_NAMES})"))
    made = {
        "length": F.log(length),
        "transitions": share(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "hexadecimal": flag(value.rlike("^[0-9a-fA-F]+$")),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), words, "")) / length,
        "slashes": share("/"),
        "dots": share(r"\."),
        "at_sign": flag(value.contains("@")),
        "assigned": named(F.regexp_extract("token", r"^([\w-]+)[=:]", 1)),
        "named_before": named(F.col("before")),
        "word_before": flag(F.col("before").rlike(r"^[\p{L}., ]*$")),
        "word_after": flag(F.col("after").rlike(r"^[\p{L}.,]*$")),
    }
    return candidates.withColumns({name: column.cast("double") for name, column in made.items()})


def _format(patterns: tuple[str, ...]) -> Column:
    return F.col("value").rlike(f"^(?:{'|'.join(patterns)})$")


def _named() -> Column:
    """Whether the token assigns its value to the name of a credential."""
    return F.lower("token").rlike(rf"^[\w-]*(?:{CREDENTIAL_NAMES})(?:[_-]?(?:key|token|value))?=")


def label_by_format(candidates: DataFrame) -> DataFrame:
    """Labelled findings from strict rules: `label` 1 for a secret, 0 for a harmless string.

    Known key formats are secrets, and so are hexadecimal or mixed strings assigned to a
    credential name. Addresses, plain numbers and file names are harmless. Candidates
    that no rule covers are left out.
    """
    assigned = F.lower(F.concat_ws(" ", "before", "token")).rlike(f"(?:{CREDENTIAL_NAMES})[\"']?\\s*[=:]")
    mixed = F.col("value").rlike("^[0-9A-Za-z+/_=-]{16,}$") & F.col("value").rlike("[A-Za-z]")
    label = F.when(_format(KEY_FORMATS), 1.0).when(_format(HARMLESS_FORMATS) & ~_named(), 0.0).when(assigned & mixed, 1.0)
    return candidates.withColumn("label", label).where("label is not null")


def scan_secrets(documents: DataFrame, findings: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Secrets in all documents: doc_id, value and probability, one row each.

    `findings` are labelled candidates (the columns of `find_candidates` and `label`); by
    default they come from `label_by_format`. At most MAX_FINDINGS of them, with distinct
    values, are used for fitting. If they hold one kind only, the rules decide alone.
    Null and empty texts have no secrets; a value that a document repeats is returned
    once; an empty table gives an empty result; further columns are ignored.
    """
    candidates = materialize(find_candidates(documents).distinct(), "secret_candidates")
    labelled = label_by_format(candidates) if findings is None else findings
    # A value that was copied often counts once.
    drawn = labelled.dropDuplicates(["value"]).orderBy(F.xxhash64("value"), "value").limit(MAX_FINDINGS)
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    drawn = materialize(vector.transform(with_features(drawn)).select("features", "label"), "secret_findings")
    kinds = {r["label"] for r in drawn.select("label").distinct().collect()}
    if len(kinds) < 2:
        ruled = label_by_format(candidates).where("label = 1").drop("label").unionByName(candidates.where(_named()))
        return ruled.select("doc_id", "value", F.lit(1.0).alias("probability")).distinct()
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7).fit(drawn)
    judged = forest.transform(vector.transform(with_features(candidates)))
    # The format of a known key leaves no doubt.
    sure = F.when(_format(KEY_FORMATS), 1.0).otherwise(vector_to_array("probability")[1])
    return (
        judged.select("doc_id", "value", sure.alias("probability"))
        .where(F.col("probability") >= threshold)
        .groupBy("doc_id", "value")
        .agg(F.max("probability").alias("probability"))
    )


def redact(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """`documents` with every found secret in `text` replaced, all columns kept."""
    found = secrets.groupBy("doc_id").agg(F.sort_array(F.collect_set("value"), asc=False).alias("_secrets"))
    # A short secret may also be a part of ordinary words, which stay.
    alone = lambda s: F.concat(
        F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])")
    )
    hidden = F.aggregate("_secrets", F.col("text"), lambda t, s: F.regexp_replace(t, alone(s), F.lit(REPLACEMENT)))
    return (
        documents.join(found, "doc_id", "left")
        .withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(hidden))
        .select(*documents.columns)
    )
