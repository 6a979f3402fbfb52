"""Finding and redacting credentials, with built-in functions only.

A rule is verified only on the documents that the trigram index leaves as its candidates. A rule without a mandatory
trigram is verified on all.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    bit_get,
    col,
    concat,
    decode,
    encode,
    flatten,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from demandloom.llm.trigrams import (
    MATCH_ALL,
    find_candidate_blocks,
    posting_slot,
    build_trigram_index,
    build_trigram_query,
)
from demandloom.runtime import materialize_lookup

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret, found as the leftmost non-overlapping matches of a Java pattern that never matches nothing.

    The secret is the numbered ``group``, with which the match must end. A match is dropped if that has fewer than
    ``min_length`` characters. Its span is the secret alone, or with ``whole_match`` also what leads up to it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    whole_match: bool = False


# A value assigned to a telling name, a cloud access key id, and a long run of hex digits.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Published formats: PEM private keys, code-hosting and chat tokens, JSON web tokens, and passwords inside URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([\w!$%&'()*+,.;=~-]++)(?=@)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """``doc_id`` and ``spans`` for every row, ordered by ``start`` and then by the number of their ``rule``.

    A span has the ``kind`` of its rule, and covers the secret, such as an assigned value, in code points with an
    exclusive ``end``. Spans of different kinds may overlap. A null or empty text has none. Every row is scanned on its
    own, whether its id is null or repeated. ``index`` may be a stored :func:`trigram_index` of these documents.
    A text of any length is scanned whole by one task, at about a megabyte a second. Other columns are not read.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, index).select(
        "doc.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[REDACTED]",
    index: DataFrame | None = None,
) -> DataFrame:
    """Every row with all its columns, and ``mask`` in place of each stretch of text that :func:`find_secrets` covers.

    Texts without secrets, null ones included, stay as they are.
    """
    doc = col("doc")
    text = when(
        size("spans") > 0, _mask_spans(col("text"), col("spans"), mask)
    ).otherwise(doc["text"])
    columns = (
        (text if name == "text" else doc[name]).alias(name) for name in docs.columns
    )
    return _scan_documents(docs, rules, index).select(*columns)


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Each row as the struct ``doc``, with its ``text`` and its ``spans``."""
    block, bit = posting_slot(col("doc_id"))
    rows = docs.select(
        struct("*").alias("doc"),
        make_valid_utf8("text").alias("text"),
        block.alias("block"),
        bit.alias("bit"),
    )
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if queries:
        if index is None:
            index = build_trigram_index(
                docs, set().union(*(query.trigrams for query in queries.values()))
            )
        rows = rows.join(
            materialize_lookup(find_candidate_blocks(index, list(queries.values()))),
            "block",
            "left",
        )
    is_candidate = {
        rule: bit_get(f"candidates_{number}", "bit") == 1
        for number, rule in enumerate(queries)
    }

    matches = {
        f"matches_{number}": when(
            is_candidate.get(rule, lit(True)),
            regexp_extract_all("text", lit(rule.pattern), 0),
        )
        for number, rule in enumerate(rules)
    }
    spans = (
        when(size(name) > 0, _locate(col("text"), col(name), rule, number)).otherwise(
            array().cast(_SPANS_TYPE)
        )
        for number, (rule, name) in enumerate(zip(rules, matches))
    )
    return rows.withColumns(matches).select(
        "doc", "text", sort_array(concat(*spans)).alias("spans")
    )


def _locate(text: Column, matches: Column, rule: SecretRule, number: int) -> Column:
    """The spans of a rule's matches. Splitting by the pattern gives the gaps between them, and so their positions."""
    pattern = lit(rule.pattern)
    gaps = F.slice(split(text, pattern), 1, size(matches))
    ends = _prefix_sums(
        zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
    )

    def covered(match: Column, secret: Column) -> Column:
        return when(
            F.length(secret) >= rule.min_length,
            F.length(match if rule.whole_match else secret),
        )

    def span(end: Column, length: Column) -> Column:
        fields = {
            "start": end - length,
            "rule": lit(number),
            "end": end,
            "kind": lit(rule.kind),
        }
        return when(
            length.isNotNull(),
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    secrets = regexp_extract_all(text, pattern, rule.group) if rule.group else matches
    return array_compact(zip_with(ends, zip_with(matches, secrets, covered), span))


def _prefix_sums(steps: Column) -> Column:
    """Running totals of positive steps, read off a tape with a mark after each. Folding would take quadratic time."""
    tape = flatten(
        transform(
            steps, lambda step: array_append(array_repeat(lit(False), step - 1), True)
        )
    )
    return array_compact(transform(tape, lambda mark, at: when(mark, at + 1)))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join by ``mask`` the stretches that no span covers: from the n-th end to the next start, where that is later."""
    begins = array_prepend(sort_array(spans["end"]), 0)
    stops = array_append(spans["start"], F.length(text))
    # Decoding would take a leading U+FEFF for a byte order mark, so every piece is given a real one.
    byte_order_mark = unhex(lit("0000FEFF"))

    def stretches(wide: Column) -> Column:
        def piece(begin: Column, stop: Column) -> Column:
            cut = substring(wide, 4 * begin + 1, 4 * (stop - begin))
            return when(begin <= stop, decode(concat(byte_order_mark, cut), "UTF-32"))

        return zip_with(begins, stops, piece)

    # At four bytes per character a piece is cut in constant time. The one-element array has the text encoded only once.
    return array_join(transform(array(encode(text, "UTF-32")), stretches)[0], mask)
