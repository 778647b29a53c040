"""Pseudonymize PII with format-preserving surrogates, so that texts still read naturally."""

import hashlib
import hmac
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    flatten,
    format_string,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from quotelake.llm.pii_entities import (
    ALPHABETS,
    ANY_ENTITY_PATTERN,
    BANK_ACCOUNT,
    CARD,
    ENTITY_TYPES,
    GIVEN_NAMES,
    IP_ADDRESS,
    NAME_WORD,
    PERSON,
    PHONE,
    SECRET,
    TITLE,
    WORD_END,
    WORD_START,
    EntityType,
)
from quotelake.llm.rows import unwrap_rows
from quotelake.scaling.keyed import join_lookup
from quotelake.scaling.projection import evaluate_once
from quotelake.workspace import materialize

# After this many collisions, treat the format as exhausted and generate longer surrogates.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 6
_ALPHANUMERIC = r"[\p{L}\p{N}]"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``entity_types``, in order of appearance.

    Covers email and IP addresses, bank account, card, phone and social security numbers, secrets
    and person names. Surrogates preserve length, punctuation, case and script. Names keep their
    gender, addresses stay valid, and account and card numbers get valid check digits.

    Each entity maps to one surrogate across the corpus, regardless of formatting. Parts of a name
    are also replaced where they appear alone in the same text. Surrogates never collide with each
    other or with a real value in the corpus, except for given names, which are permuted within
    their lists. The mapping depends on ``key``; keep both the key and query plans secret.

    Texts with no entities, including null and empty ones, pass through without a shuffle.
    Duplicate rows get identical results, and ``doc_id`` is not used.
    """
    if not key:
        raise ValueError("surrogates need a key")
    rows = docs.select(struct("*").alias("row"))
    has_pii = coalesce(col("row.text").rlike(ANY_ENTITY_PATTERN), lit(False))
    clean_docs = unwrap_rows(
        rows.filter(~has_pii), entity_types=array().cast("array<string>")
    )

    texts = materialize(_split_at_mentions(rows.filter(has_pii)))
    mentions = materialize(_parse_mentions(texts))
    join_keys = ["kind", "identity"]
    entities = (
        mentions.select(*join_keys)
        .filter(col("identity").rlike(_ALPHANUMERIC))
        .distinct()
    )
    words = sort_array(
        collect_list(struct("word", _format_surrogate(key).alias("text")))
    )
    replacement = struct(
        "position", "kind", array_join("words.text", " ").alias("text")
    )
    replacements = (
        join_lookup(mentions, assign_surrogates(entities, key), join_keys, "left")
        .groupBy("serial", "position", "kind")
        .agg(words.alias("words"))
        .groupBy("serial")
        .agg(sort_array(collect_list(replacement)).alias("new"))
    )
    segments = zip_with("gaps", "new.text", lambda gap, new: concat_ws("", gap, new))
    pseudonymized_docs = unwrap_rows(
        texts.join(replacements, "serial"),
        text=array_join(segments, ""),
        entity_types=col("new.kind"),
    )
    return clean_docs.union(pseudonymized_docs)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``identity``.

    A surrogate never equals a real identity of the same kind. Each round generates a candidate for
    every pending entity. If several draw the same unused value, the smallest identity gets it and
    the rest are retried.
    """
    pending = materialize(entities)
    reserved = pending.select("kind", col("identity").alias("surrogate"))
    assignments = []
    for attempt in count():
        seed = _hmac(key, concat_ws("|", "kind", lit(attempt), "identity"))
        is_hex = (col("kind") == SECRET.name) & col("identity").rlike("^[0-9a-f]+$")
        inputs = evaluate_once(seed=seed, hexadecimal=is_hex)
        candidates = pending.select("kind", "identity", inputs).select(
            "kind", "identity", evaluate_once(surrogate=_generate_candidate(attempt))
        )
        assigned = materialize(
            candidates.join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("identity").alias("identity"))
        )
        assignments.append(assigned)
        reserved = reserved.union(assigned.select("kind", "surrogate"))
        pending = materialize(pending.join(assigned, ["kind", "identity"], "left_anti"))
        if pending.count() == 0:
            return reduce(DataFrame.union, assignments)


def _split_at_mentions(rows: DataFrame) -> DataFrame:
    """Assign row ids and split each text into ``mentions`` and the ``gaps`` around them."""
    text = col("row.text")
    people = F.filter("mentions", lambda mention: mention.rlike(f"^{PERSON.pattern}$"))
    full_names = transform(
        people, lambda person: regexp_replace(person, f"^{TITLE}", "")
    )
    names = array_distinct(
        flatten(transform(full_names, lambda name: split(name, " ")))
    )
    names = F.filter(names, lambda name: name.rlike(f"^{NAME_WORD}$"))
    # Sort descending so that a hyphenated name matches before its prefix does.
    name_pattern = nullif(array_join(sort_array(names, asc=False), "|"), lit(""))
    capital_start = rf"{WORD_START}(?=\p{{Lu}})"
    extended_pattern = concat(
        lit(f"{ANY_ENTITY_PATTERN}|{capital_start}(?:"),
        name_pattern,
        lit(f"){WORD_END}"),
    )
    return (
        rows.withColumn(
            "mentions", regexp_extract_all(text, lit(ANY_ENTITY_PATTERN), 0)
        )
        .withColumn("wider", extended_pattern)
        .select(
            monotonically_increasing_id().alias("serial"),
            col("row").withField("text", lit("")).alias("row"),
            coalesce(regexp_extract_all(text, col("wider"), 0), "mentions").alias(
                "mentions"
            ),
            split(text, coalesce("wider", lit(ANY_ENTITY_PATTERN))).alias("gaps"),
        )
    )


def _parse_mentions(texts: DataFrame) -> DataFrame:
    """Parse mentions into ``kind``, ``head``, ``body``, ``tail`` and a normalized ``identity``.

    Person names get one row per ``word``, so each part is replaced consistently in any full name.
    """
    mention, kind = col("mention"), col("kind")

    def extract_group(group: int) -> Column:
        return _dispatch_by_kind(
            lambda entity_type: regexp_extract(
                mention, f"(?s)^({entity_type.head})(.*?)({entity_type.tail})\\z", group
            )
        )

    matches = [
        when(mention.rlike(f"^(?:{entity_type.pattern})$"), entity_type.name)
        for entity_type in ENTITY_TYPES
    ]
    names = regexp_extract_all(mention, lit(f"(?:{TITLE})?[^ ]+"), 0)
    words = when(kind == PERSON.name, names).otherwise(array(mention))
    is_number = kind.isin(BANK_ACCOUNT.name, CARD.name, PHONE.name)
    normalized = when(is_number, regexp_replace("body", r"\W", "")).otherwise(
        col("body")
    )
    return (
        texts.select("serial", posexplode("mentions").alias("position", "mention"))
        .select("*", evaluate_once(kind=coalesce(*matches, lit(PERSON.name))))
        .select(
            "serial", "position", "kind", posexplode(words).alias("word", "mention")
        )
        .withColumns(
            {
                "head": extract_group(1),
                "body": extract_group(2),
                "tail": extract_group(3),
            }
        )
        .withColumn("identity", lower(normalized))
        .drop("mention")
    )


def _dispatch_by_kind(build_expr: Callable[[EntityType], Column]) -> Column:
    return coalesce(
        *(
            when(col("kind") == entity_type.name, build_expr(entity_type))
            for entity_type in ENTITY_TYPES
        )
    )


def _hmac(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA-256 as defined in RFC 2104."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(sha2(concat(lit(bytes(b ^ pad for b in block)), digest), 256))
    return digest


def _seeded_random_index(position: Column, num_choices: Column | int) -> Column:
    return pmod(xxhash64("seed", position), num_choices).cast("int")


def _generate_candidate(attempt: int) -> Column:
    """Generate a candidate surrogate from ``seed`` in the same format as ``identity``."""
    kind, identity = col("kind"), col("identity")
    fallback_level = max(0, attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)
    last_alnum = regexp_extract(reverse(identity), _ALPHANUMERIC, 0)
    template = split(concat(identity, repeat(last_alnum, 2 * fallback_level)), "")

    def substitute(character: Column, position: Column) -> Column:
        def sample_char(alphabet: str) -> Column:
            return substring(
                lit(alphabet), _seeded_random_index(position, len(alphabet)) + 1, 1
            )

        # Preserve a card's first digit, which identifies its network.
        case_expr = when((kind == CARD.name) & (position == 0), character)
        case_expr = case_expr.when(
            character.between("a", "f") & col("hexadecimal"), sample_char("abcdef")
        )
        for char_class, alphabet in ALPHABETS:
            case_expr = case_expr.when(
                character.rlike(char_class), sample_char(alphabet)
            )
        return case_expr.otherwise(character)

    characters = transform(template, substitute)
    return (
        when(kind == IP_ADDRESS.name, _generate_ip_address(fallback_level))
        .when(
            kind == CARD.name,
            _append_luhn_digit(F.slice(characters, 1, size(template) - 1)),
        )
        .when(
            kind == BANK_ACCOUNT.name, _build_iban(left(identity, lit(2)), characters)
        )
        .otherwise(array_join(characters, ""))
    )


def _generate_ip_address(fallback_level: int) -> Column:
    """Generate an address with the same digits per octet, falling back to any IPv4, then IPv6."""
    if fallback_level > _MAX_FORMAT_PRESERVING_ATTEMPTS:
        groups = regexp_extract_all(lower(F.hex("seed")), lit("...."), 0)
        return concat_ws(":", lit("fd00"), F.slice(groups, 1, 7))

    def generate_octet(original: Column, position: Column) -> Column:
        if fallback_level:
            return _seeded_random_index(position, 256)
        min_value, num_choices = (
            lit(n)[length(original) - 1] for n in ([1, 10, 100], [9, 90, 155])
        )
        return min_value + _seeded_random_index(position, num_choices)

    return array_join(
        transform(split("identity", r"\."), generate_octet).cast("array<string>"), "."
    )


def _append_luhn_digit(digits: Column) -> Column:
    """Join the digits and append their Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    total = aggregate(
        transform(reverse(digits), weight_digit), lit(0), lambda acc, x: acc + x
    )
    return concat(array_join(digits, ""), pmod(-total, 10).cast("string"))


def _build_iban(country: Column, characters: Column) -> Column:
    """Replace the first four characters with the country code and ISO 13616 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    account = substr(array_join(characters, ""), lit(5))
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _given_name_surrogates(key: bytes) -> dict[str, str]:
    """Map each given name to its successor in a keyed cyclic permutation of its list."""
    successors = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        successors |= dict(zip(cycle, [*cycle[1:], cycle[0]]))
    return successors


def _format_surrogate(key: bytes) -> Column:
    """Format ``surrogate`` with the case and punctuation of the original mention."""
    kind = col("kind")

    def match_case(old_char: Column, new_char: Column) -> Column:
        return when(old_char != lower(old_char), upper(new_char)).otherwise(new_char)

    def append_char(state: Column, old_char: Column) -> Column:
        new_char = match_case(old_char, left(state.rest, lit(1)))
        replaced = make_state(concat(state.done, new_char), substr(state.rest, lit(2)))
        copied = make_state(concat(state.done, old_char), state.rest)
        return when(old_char.rlike(_ALPHANUMERIC), replaced).otherwise(copied)

    def make_state(output: Column, remaining: Column) -> Column:
        return struct(output.alias("done"), remaining.alias("rest"))

    initial_state = make_state(
        lit(""), regexp_replace("surrogate", r"[^\p{L}\p{N}]", "")
    )
    body = aggregate(
        split("body", ""),
        initial_state,
        append_char,
        lambda state: concat(state.done, state.rest),
    )
    # Secrets can be very long but align with their surrogates, so format them in a single pass.
    is_aligned = (kind == SECRET.name) & (length("body") == length("identity"))
    cased_chars = zip_with(split("body", ""), split("surrogate", ""), match_case)
    body = when(is_aligned, array_join(cased_chars, "")).otherwise(body)
    body = when(kind == IP_ADDRESS.name, col("surrogate")).otherwise(body)

    name_map = _given_name_surrogates(key)
    name_map = map_from_arrays(lit(list(name_map)), lit(list(name_map.values())))
    words = transform(split("head", " "), lambda word: coalesce(name_map[word], word))
    head = when(kind == PERSON.name, array_join(words, " ")).otherwise(col("head"))
    return concat(head, coalesce(body, "body"), "tail")
