"""Finding and removing personal data, and terms that give it away.

Addresses and numbers are found by pattern.  A word in the same document as such
an entity can reveal it too: its disclosure is the pointwise mutual information of
word and entity over all documents, as a share of the entity's own information.
Words that disclose more than a threshold are removed wherever the entity stands.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm.stored import stored
from lodgewise.sources.tables import read_table

# Each pattern starts only where a run of its first characters starts, or where the last match ended;
# possessive runs then keep the time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
MARKS = {"email": "@", "phone": "+", "ip": "."}  # texts without this character hold none of the kind
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
DIGITS = "translate(m, ' ().+-', '')"
VALID = {
    "email": "true",
    "ip": rf"m RLIKE r'^{OCTET}(?:\.{OCTET}){{3}}$'",
    "card": f"length({DIGITS}) BETWEEN 16 AND 19 AND luhn_check({DIGITS})",
    "phone": f"length({DIGITS}) BETWEEN 8 AND 15",
}
KINDS = tuple(PATTERNS)
TERM = "term"
SPAN = "struct<start: int, end: int>"

DISCLOSURE = 0.8      # share of an entity's information that a word may reveal
CONTEXTS = 3          # different surroundings in which word and entity must meet
REACH = 100           # characters on each side of an entity that tell copies of a passage apart


def _matches(text: Column, kind: str) -> Column:
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    mark = MARKS.get(kind)
    return F.when(F.contains(text, F.lit(mark)), found).otherwise(F.array().cast("array<string>")) if mark else found


def _spans(text: str, pattern: str, matches: str, valid: str) -> Column:
    """Start and end of each valid match, from the lengths of what lies between matches."""
    return F.expr(f"""
        CASE WHEN size({matches}) > 0 THEN aggregate(
            zip_with(split({text}, {pattern}, -1), {matches},
                     (g, m) -> named_struct('gaps', length(g), 'matches', m)),
            named_struct('at', 0, 'spans', cast(array() AS array<{SPAN}>)),
            (s, x) -> named_struct(
                'at', s.at + x.gaps + coalesce(length(x.matches), 0),
                'spans', CASE WHEN exists(array(x.matches), m -> m IS NOT NULL AND ({valid}))
                    THEN concat(s.spans, array(cast(named_struct(
                        'start', s.at + x.gaps, 'end', s.at + x.gaps + length(x.matches)) AS {SPAN})))
                    ELSE s.spans END),
            s -> s.spans)
        ELSE cast(array() AS array<{SPAN}>) END""")


def find_entities(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``<kind>_matches`` and ``<kind>_spans`` for each kind; a missing text counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    found = documents.withColumns({text: content} | {f"{k}_matches": _matches(content, k) for k in KINDS})
    return found.withColumns({f"{k}_spans": _spans(text, f"r'{PATTERNS[k]}'", f"{k}_matches", VALID[k]) for k in KINDS})


def _words(text: Column) -> Column:
    """The distinct words of a text; those inside an address do not count."""
    outside = F.when(F.contains(text, F.lit(MARKS["email"])), F.regexp_replace(text, F.lit(PATTERNS["email"]), F.lit(" "))).otherwise(text)
    return F.filter(F.array_distinct(F.split(F.lower(outside), r"[^\p{L}]+")), lambda w: F.length(w) > 2)


def _surroundings(found: DataFrame, key: str) -> DataFrame:
    """One row per document and entity, with a hash of the words around it."""
    every = F.concat(*(F.col(f"{k}_spans") for k in KINDS))
    spans = (found.where((F.size(every) > 0) & F.col(key).isNotNull())
             .select(F.col(key).alias("doc"), "text", F.explode(every).alias("span")))
    start, end = F.col("span.start"), F.col("span.end")
    left = F.split(F.substr("text", F.greatest(start - REACH, F.lit(0)) + 1, F.least(start, F.lit(REACH))), r"[^\p{L}]+")
    right = F.split(F.substr("text", end + 1, F.lit(REACH)), r"[^\p{L}]+")
    # where the text goes on, the outermost word may be cut
    inner = F.concat(F.slice(left, F.when(start > REACH, 2).otherwise(1), F.size(left)),
                     F.slice(right, F.lit(1), F.size(right) - F.when(F.length("text") > end + REACH, 1).otherwise(0)))
    words = F.array_distinct(F.filter(F.transform(inner, F.lower), lambda w: F.length(w) > 2))
    return (spans.select("doc", F.lower(F.substr("text", start + 1, end - start)).alias("entity"),
                         F.xxhash64(F.array_sort(words)).alias("context"))
            .groupBy("doc", "entity").agg(F.min("context").alias("context")))


def disclosing_terms(documents: DataFrame, found: DataFrame, key: str = "doc_id",
                     disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """Per document the words that disclose an entity it holds: (doc, terms).

    Word and entity meet where they stand in the same document, however far
    apart.  Copies of one passage are one context, so a word needs ``contexts``
    different surroundings of the entity before it can count as evidence.
    """
    met = stored(_surroundings(found, key), "entity-surroundings")
    # an entity with fewer surroundings than a word needs has no such word
    entities = stored(met.groupBy("entity").agg(F.count("*").alias("entity_docs"), F.count_distinct("context").alias("contexts"))
                      .where(F.col("contexts") >= contexts).drop("contexts"), "entities")
    held = stored(met.join(entities, "entity").groupBy("doc")
                  .agg(F.collect_list(F.struct("entity", "entity_docs", "context")).alias("entities")), "entities-held")
    pairs = (documents.select(F.col(key).alias("doc"), "text").join(held, "doc")
             .select("entities", F.explode(_words(F.col("text"))).alias("term")).select("term", F.inline("entities")))
    # counted where the documents lie, so a common entity is not gathered in one place
    often = stored(pairs.groupBy("entity", "entity_docs", "term")
                   .agg(F.count("*").alias("together"), F.count_distinct("context").alias("contexts"))
                   .where(F.col("contexts") >= contexts), "entity-terms")
    spread = (documents.select(F.explode(_words(F.col("text"))).alias("term")).select(F.xxhash64("term").alias("term_hash"))
              .groupBy("term_hash").agg(F.count("*").alias("term_docs")))
    total = documents.agg(F.count("*").alias("all_docs"))
    known = F.log2(F.col("all_docs") / F.col("entity_docs"))
    shared = F.log2(F.col("all_docs") * F.col("together") / (F.col("entity_docs") * F.col("term_docs")))
    telling = (often.withColumn("term_hash", F.xxhash64("term")).join(spread, "term_hash")
               .join(F.broadcast(total))  # one row
               .where((known > 0) & (shared >= disclosure * known)).select("entity", "term"))
    return stored(met.select("doc", "entity").join(telling, "entity")
                  .groupBy("doc").agg(F.array_sort(F.collect_set("term")).alias("terms")), "disclosing-terms")


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text",
                       disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """Find personal data in every whole text.

    Returns the documents (a missing text becomes empty) with ``<kind>_spans``
    for email, ip, card, phone and term: arrays of (start, end) in characters,
    end exclusive.  A document whose key is missing gets no terms.
    """
    rows = documents.withColumn("text", F.coalesce(F.col(text), F.lit("")))
    found = find_entities(rows)
    terms = disclosing_terms(rows, found, key, disclosure, contexts)
    joined = found.join(terms, found[key] == terms["doc"], "left").drop("doc")
    pattern = F.concat(F.lit(r"(?<![\p{L}<])(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    lowered = joined.withColumns({"term_pattern": F.coalesce(F.concat(F.lit("(?iu)"), pattern), F.lit("$."))})
    matched = lowered.withColumn("term_matches", F.when(
        F.col("terms").isNotNull(), F.expr("regexp_extract_all(text, term_pattern, 0)"))
        .otherwise(F.array().cast("array<string>")))
    return matched.withColumn("term_spans", _spans("text", "term_pattern", "term_matches", "true"))


def redact(found: DataFrame) -> DataFrame:
    """Replace what :func:`find_personal_data` found in ``text`` by its kind, such as ``<EMAIL>``."""
    text = F.col("text")
    out = found
    for kind in ("email", "phone", "card", "ip"):
        # match again: an address or number inside one that is gone already is gone too
        out = out.withColumn("_matches", F.when(F.size(f"{kind}_spans") > 0, F.regexp_extract_all(
            text, F.lit(PATTERNS[kind]), F.lit(0))))
        out = out.withColumn("text", F.when(F.size("_matches") > 0, F.expr(f"""array_join(
            zip_with(split(text, r'{PATTERNS[kind]}', -1), _matches, (gap, m) -> concat(gap,
                CASE WHEN m IS NULL THEN '' WHEN {VALID[kind]} THEN '<{kind.upper()}>' ELSE m END)), '')"""))
            .otherwise(text))
    return out.withColumn("text", F.when(F.size("term_spans") > 0, F.expr(
        "regexp_replace(text, term_pattern, '<TERM>')")).otherwise(text)).drop("_matches")


def _listed(kinds: tuple[str, ...]) -> Column:
    def named(kind: str) -> Column:
        return F.transform(f"{kind}_spans", lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    return F.array_join(F.concat(*map(named, kinds)), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts per kind, a hash of the patterns' spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(F.size(f"{k}_spans").cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(_listed(KINDS), 256).alias("base_sha256"), _listed((*KINDS, TERM)).alias("spans"))
