"""Keyed surrogates for personal data and secrets, on built-in functions alone.

A surrogate looks like what it replaces. Identifiers keep their separators, case and script, a
card its Luhn residue, an IBAN its country and a valid check, and an address its top-level domain.
Names keep their gender and script.

Every spelling of one entity gets the same surrogate: identifiers across the corpus, and names
within their document, where a given or family name is also found when it stands alone later.
Surrogates are checked against each other and against the originals, and those that collide are
drawn again. So different entities stay different, and none turns into another real one.

A name is the whole run of name parts after a title or from a known given name on, in Latin,
Cyrillic or Greek script. Its initials are replaced too.
"""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    create_map,
    explode,
    expr,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from ratelab.llm import entities, scratch

# Kinds in which spaces and punctuation are only layout.
KINDS_WITH_SEPARATORS = ("card", "iban", "national_id", "phone")

# Kinds in which upper case is only layout.
CASE_INSENSITIVE_KINDS = ("email", "ipv6", "name")

# How many characters at the front say what sort of identifier it is, and not whose.
PRESERVED_PREFIX_LENGTHS = {"card": 1, "iban": 2}

# A phone number is keyed by its last digits, so it stays recognisable without its area code.
LOCAL_DIGITS = 7

# After so many draws the format may have no free value left, and surrogates start to grow.
FORMAT_PRESERVING_ATTEMPTS = {"name": 3, "identifier": 8}

CORPUS_SCOPE = -1
ENTITY_KEYS = ["scope", "value"]

Sampler = Callable[[Column, Column | int], Column]


def replace(documents: DataFrame, key: str) -> DataFrame:
    """The rows with surrogates in ``text``, and with ``n_entities``, the mentions replaced.

    The same key and corpus give the same surrogates. The key is a literal in the query plan, so
    keep plans and event logs as private as the input, and the checkpoint folder too.

    A text in which nothing is found, also a null or empty one, is returned as it is and never
    shuffled. Texts and mentions of any length are read whole, in linear time. Repeated rows are all
    kept and rewritten alike, and an empty table stays empty. Other columns pass through, except
    that one named ``n_entities`` is replaced.
    """
    searched = _split_at_mentions(documents.drop("n_entities"))
    searched = scratch.materialize(searched, "mentions", is_bulky=True)
    has_entities = col("between").isNotNull()
    found = searched.filter(has_entities)
    mentions = _normalise_mentions(found)
    vault = _build_surrogate_vault(mentions, _people(found), key)

    surrogate = when(col("surrogate").isNotNull(), _format_surrogate()).otherwise(
        col("mention")
    )
    replacements = (
        scratch.skew_aware_join(mentions, vault, ENTITY_KEYS, "left")
        .groupBy("doc")
        .agg(
            sort_array(collect_list(struct("place", surrogate.alias("text")))).alias(
                "new"
            ),
            count("surrogate").alias("n_entities"),
        )
    )
    woven = zip_with("between", "new.text", lambda kept, new: concat_ws("", kept, new))
    rewritten = found.join(replacements, "doc").select(
        col("row").withField("text", array_join(woven, "")).alias("row"), "n_entities"
    )
    untouched = searched.filter(~has_entities).select("row", lit(0).alias("n_entities"))
    return untouched.unionAll(rewritten).select("row.*", "n_entities")


def _split_at_mentions(documents: DataFrame) -> DataFrame:
    """Each row with its ``mentions`` and the text ``between`` them, or as it is if it has none.

    Where a text names a person, each capitalised word may be that name and is cut out too.
    """
    text = col("text")
    has_people = size("people") > 0
    narrow = entities.ANY_IDENTIFIER_PATTERN
    wide = f"{entities.ANY_IDENTIFIER_PATTERN}|{entities.NAME_PART_PATTERN}"

    def extract(pattern: str) -> Column:
        return regexp_extract_all(text, lit(pattern), 0)

    has_mentions = size("mentions") > 0
    between = when(has_people, split(text, wide)).when(
        has_mentions, split(text, narrow)
    )
    return (
        documents.select(
            struct("*").alias("row"),
            text,
            extract(entities.PERSON_PATTERN).alias("people"),
        )
        .withColumn(
            "mentions", when(has_people, extract(wide)).otherwise(extract(narrow))
        )
        .select(
            monotonically_increasing_id().alias("doc"),
            col("row")
            .withField("text", when(has_mentions, "").otherwise(text))
            .alias("row"),
            "people",
            "mentions",
            between.alias("between"),
        )
    )


def _normalise_mentions(found: DataFrame) -> DataFrame:
    """Each mention's ``kind``, and the ``value`` that all its spellings share within ``scope``."""
    mention, kind = col("mention"), col("kind")
    patterns = entities.IDENTIFIER_PATTERNS | {
        "name": rf"{entities.NAME_PATTERN}|\p{{Lu}}"
    }
    kinds = [
        when(mention.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in patterns.items()
    ]
    national = substr(mention, length(_extract_name_parts()) + 1)
    value = (
        when(
            kind.isin(*KINDS_WITH_SEPARATORS), regexp_replace(national, "[^0-9A-Z]", "")
        )
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(mention))
        .otherwise(mention)
    )
    return (
        found.select("doc", posexplode("mentions").alias("place", "mention"))
        .withColumn("kind", coalesce(*kinds, lit("secret")))
        .withColumn("scope", when(kind == "name", col("doc")).otherwise(CORPUS_SCOPE))
        .withColumn("value", value)
    )


def _extract_name_parts() -> Column:
    prefix = regexp_extract("mention", entities.DIALLING_PREFIX_PATTERN, 0)
    return when(col("kind") == "phone", prefix).otherwise("")


def _people(found: DataFrame) -> DataFrame:
    """Each part of each person's name, with the ``pool`` that its surrogate comes from."""
    titles = col("titles")
    parts = col("parts")
    word = col("word")
    shown = [
        (split(titles, "[. ]+"), *of_gender) for of_gender in entities.TITLES.items()
    ]
    shown += [
        (F.slice(parts, 1, 1), style.split()[1], names)
        for style, names in entities.GIVEN_NAMES.items()
    ]
    genders = [
        when(arrays_overlap(words, split(lit(listed), " ")), gender)
        for words, gender, listed in shown
        if gender != "unknown"
    ]
    part = (
        when(length(word) == 1, "initial")
        .when(col("place") == size(parts) - 1, "family")
        .otherwise("given")
    )
    name = substr("person", length(titles) + 1)
    return (
        found.select(col("doc").alias("scope"), explode("people").alias("person"))
        .withColumn("titles", regexp_extract("person", entities.PERSON_PATTERN, 1))
        .withColumn(
            "parts", regexp_extract_all(name, lit(entities.NAME_PART_PATTERN), 0)
        )
        .withColumn("gender", coalesce(*genders, lit("unknown")))
        .select("*", posexplode(parts).alias("place", "word"))
        .groupBy("scope", lower(word).alias("value"))
        .agg(F.min(concat_ws(" ", part, _detect_script(word), "gender")).alias("pool"))
    )


def _build_surrogate_vault(
    mentions: DataFrame, people: DataFrame, key: str
) -> DataFrame:
    """A ``surrogate`` per entity. Each pass draws for those without one, and checks them all."""
    originals = (
        mentions.groupBy(ENTITY_KEYS)
        .agg(F.min("kind").alias("kind"))
        .join(people, ENTITY_KEYS, "left")
        .withColumn("is_entity", (col("kind") != "name") | col("pool").isNotNull())
    )
    originals = scratch.materialize(originals, "originals")
    reserved = originals.select(
        "scope", col("value").alias("claim"), lit(0).alias("right")
    )
    vault = originals.filter("is_entity").select(
        *ENTITY_KEYS, "kind", "pool", lit(None).cast("string").alias("surrogate")
    )
    is_open = col("surrogate").isNull()
    by_right = Window.partitionBy("scope", lower("claim")).orderBy("right", "value")
    for attempt in itertools.count():
        claims = vault.withColumns(
            {
                "claim": coalesce("surrogate", _generate_candidate(key, attempt)),
                "right": when(is_open, 2).otherwise(1),
            }
        ).unionByName(reserved, allowMissingColumns=True)
        granted = when(row_number().over(by_right) == 1, col("claim"))
        settled = (
            claims.withColumn("surrogate", granted)
            .filter("right > 0")
            .select(vault.columns)
        )
        vault, n_open = scratch.materialize_and_count(settled, "vault", is_open)
        if not n_open:
            return vault.select(*ENTITY_KEYS, "surrogate")


def _generate_candidate(key: str, attempt: int) -> Column:
    kind, value = col("kind"), col("value")
    seed = when(kind == "phone", right(value, lit(LOCAL_DIGITS))).otherwise(value)
    digest = sha2(concat_ws("\x1f", lit(key), kind, seed, lit(attempt)), 256)
    return _let(digest, lambda digest: _surrogate_from_digest(digest, attempt))


def _surrogate_from_digest(digest: Column, attempt: int) -> Column:
    kind, value = col("kind"), col("value")

    def draw(place: Column, n: Column | int) -> Column:
        """A keyed number from 0 to below ``n``."""
        drawn = substring(sha2(concat(digest, place), 256), 1, 12)
        return (conv(drawn, 16, 10).cast("long") % n).cast("int")

    def checked(scrambled: Column) -> Column:
        card = when(kind == "card", _match_luhn_validity(scrambled, value))
        return card.when(kind == "iban", _with_iban_check_digits(scrambled)).otherwise(
            scrambled
        )

    scrambled = _let(_randomise_characters(value, kind, draw), checked)
    identifier = when(kind == "ipv4", _generate_ipv4(value, draw)).otherwise(scrambled)
    n_more = {
        sort: max(0, attempt + 1 - draws)
        for sort, draws in FORMAT_PRESERVING_ATTEMPTS.items()
    }
    more_digits = [draw(lit(-n), 10) for n in range(1, n_more["identifier"] + 1)]

    def name(pool: Column) -> Column:
        n_names = 1 + (n_more["name"] + 1) // 2
        return concat_ws("-", *(pool[draw(lit(n), size(pool))] for n in range(n_names)))

    return when(kind == "name", _let(_name_pools()[col("pool")], name)).otherwise(
        concat(identifier, *more_digits)
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, and not again for each character."""
    return transform(array(value), lambda bound: use(bound))[0]


def _name_pools() -> Column:
    """Names by part, script and gender. Where a script has none for a gender, its others serve."""
    initials = {
        script: " ".join(letters.upper())
        for script, letters in entities.ALPHABETS.items()
    }
    parts = {
        "given": entities.GIVEN_NAMES,
        "family": entities.FAMILY_NAMES,
        "initial": initials,
    }
    pools = []
    for part, styles in parts.items():
        for script, gender in itertools.product(entities.ALPHABETS, entities.TITLES):
            of_script = " ".join(
                names for style, names in styles.items() if script in style
            )
            names = styles.get(f"{script} {gender}", of_script)
            pools.append(f"'{part} {script} {gender}', split('{names}', ' ')")
    return expr(f"map({', '.join(pools)})")


def _detect_script(text: Column) -> Column:
    scripts = [
        when(text.rlike(rf"^\p{{Is{name}}}"), name) for name in entities.ALPHABETS
    ]
    return coalesce(*scripts, lit("Latin"))


def _randomise_characters(value: Column, kind: Column, draw: Sampler) -> Column:
    """Each digit and letter redrawn from its own alphabet. Places count from the right."""
    front = coalesce(
        *(when(kind == name, n) for name, n in PRESERVED_PREFIX_LENGTHS.items()), lit(0)
    )
    vendor = regexp_extract(value, "^(?:AKIA|[a-z]{2,4}[_-])", 0)
    top_level = substring_index(value, ".", -1)
    outline = struct(
        length(value).alias("n_chars"),
        when(kind == "secret", length(vendor)).otherwise(front).alias("in_front"),
        when(kind == "email", length(top_level)).otherwise(0).alias("at_end"),
        value.rlike("^[0-9A-Fa-f:]++$").alias("is_hex"),
    )
    alphabets = create_map(*map(lit, itertools.chain(*entities.ALPHABETS.items())))

    def redrawn(whole: Column) -> Column:
        def redraw(character: Column, at: Column) -> Column:
            place = whole.n_chars - at
            letters = when(whole.is_hex, "abcdef").otherwise(
                alphabets[_detect_script(character)]
            )
            letter = letters.substr(draw(place, length(letters)) + 1, lit(1))
            digit = (F.ascii(character) + draw(place, 10)) % 10
            return (
                when((at < whole.in_front) | (place <= whole.at_end), character)
                .when(character.rlike(r"\p{N}"), digit.cast("string"))
                .when(character.rlike(r"\p{Lu}"), upper(letter))
                .when(character.rlike(r"\p{L}"), letter)
                .otherwise(character)
            )

        return array_join(transform(split(value, ""), redraw), "")

    return _let(outline, redrawn)


def _generate_ipv4(value: Column, draw: Sampler) -> Column:
    """A valid address whose parts have as many digits as before."""

    def redraw(octet: Column, at: Column) -> Column:
        lowest, n = (
            lit(by_digits)[length(octet) - 1]
            for by_digits in ([1, 10, 100], [9, 90, 124])
        )
        return (lowest + draw(at, n)).cast("string")

    return array_join(transform(split(value, r"\."), redraw), ".")


def _match_luhn_validity(digits: Column, original: Column) -> Column:
    """End the digits so that they pass the Luhn check exactly if the original does."""

    def luhn_sum(number: Column) -> Column:
        def term(digit: Column, at: Column) -> Column:
            doubled = translate(digit, "0123456789", "0246813579")
            return when(at % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = transform(split(reverse(number), ""), term)
        return aggregate(terms, lit(0), lambda so_far, more: so_far + more)

    body = regexp_replace(digits, ".$", "")
    return concat(body, pmod(luhn_sum(original) - luhn_sum(concat(body, lit("0"))), 10))


def _with_iban_check_digits(iban: Column) -> Column:
    def step(rest: Column, character: Column) -> Column:
        return concat(rest, conv(character, 36, 10)).cast("int") % 97

    country = substring(iban, 1, 2)
    account = substring(iban, 5, 34)
    rest = aggregate(split(concat(account, country, lit("00")), ""), lit(0), step)
    return concat(country, lpad((98 - rest).cast("string"), 2, "0"), account)


def _format_surrogate() -> Column:
    """The surrogate, with the mention's dialling prefix, separators and upper case."""
    kind = col("kind")
    mention = col("mention")
    surrogate = col("surrogate")

    def fill(done: Column, character: Column) -> Column:
        is_layout = ~character.rlike("[0-9A-Z]")
        new = when(is_layout, character).otherwise(
            surrogate.substr(done.n_used + 1, lit(1))
        )
        n_used = done.n_used + (~is_layout).cast("int")
        return struct(concat(done.text, new).alias("text"), n_used.alias("n_used"))

    def finish(done: Column) -> Column:
        return concat(done.text, substr(surrogate, done.n_used + 1))

    def cased(old: Column, new: Column) -> Column:
        return when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new)

    prefix = _extract_name_parts()
    start = struct(prefix.alias("text"), lit(0).alias("n_used"))
    grouped = aggregate(
        split(substr(mention, length(prefix) + 1), ""), start, fill, finish
    )
    by_letter = array_join(
        zip_with(split(mention, ""), split(surrogate, ""), cased), ""
    )
    return (
        when(kind.isin(*KINDS_WITH_SEPARATORS), grouped)
        .when(kind != "name", by_letter)
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(surrogate)
    )
