"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Each model gives the probability of a character given the previous one. Training and scoring use only
built-in Spark functions; only the fixed-size transition table is collected to the driver.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    initcap,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    stack,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from ceteris.expressions import literal
from ceteris.llm.columns import column, let

# Valid token characters: the standard and URL-safe base64 alphabets.
ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Words common in identifiers, paths and URLs, which a prose corpus may lack.
IDENTIFIER_WORDS = """
    abstract account add address api application array backup base block blog buffer build button cache callback
    check child class click client close column com command config connection content context controller convert
    copy count create customer data default delete description directory display document download element empty
    engine error event exception execute export factory field file filter find first fix format framework function
    get global group handler header home http image import index info initialize input instance item job json key
    label layout length library license link list load local lock login manager map max maximum message method
    model module name network new next node number object open option order output package page parse password path
    policy print process product profile project property provider public query queue quick read record release
    remove report request resource response result review row schedule search security select server service
    session set settings size socket source start status storage stream string subject support switch system table
    task template test text thread time token type update user util value variable version view window work write
""".split()

_NUM_ASCII_CODES = 128
_SMOOTHING = 0.5


@dataclass(frozen=True)
class TokenModels:
    """The log2 likelihood ratio, random string versus identifier, of each transition between ASCII codes."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log2 likelihood ratio that ``token`` is random, ignoring characters outside the alphabet."""
        # A single constant-folded string is much faster to plan than thousands of literals.
        table = split(lit(" ".join(map(repr, self.log_ratios))), " ").cast(
            "array<double>"
        )
        return aggregate(
            _encode_bigrams(token), lit(0.0), lambda acc, bigram: acc + table[bigram]
        )


def fit_token_models(samples: DataFrame) -> TokenModels:
    """Fit both models on the ``token`` column and ``is_random`` label, skipping rows where either is null.

    Counts use additive smoothing of 0.5. With no samples, the models are identical and no token scores as random.
    """
    observed_bigrams = samples.filter("is_random IS NOT NULL").select(
        "is_random", explode(_encode_bigrams(col("token"))).alias("step")
    )
    all_bigrams = samples.sparkSession.range(
        _NUM_ASCII_CODES**2, numPartitions=1
    ).selectExpr("int(id) AS step")
    valid_bigrams = all_bigrams.filter(
        f"(step < {_NUM_ASCII_CODES} OR contains({literal(ALPHABET)}, char(step div {_NUM_ASCII_CODES})))"
        f" AND contains({literal(ALPHABET)}, char(step % {_NUM_ASCII_CODES}))"
    )
    counts = observed_bigrams.unionByName(
        valid_bigrams, allowMissingColumns=True
    ).groupBy("step")
    counts = counts.agg(
        (count_if("is_random") + _SMOOTHING).alias("random"),
        (count_if(~col("is_random")) + _SMOOTHING).alias("ordinary"),
    )
    prev_char_window = Window.partitionBy(expr(f"step div {_NUM_ASCII_CODES}"))
    p_random, p_ordinary = (
        col(name) / F.sum(name).over(prev_char_window)
        for name in ("random", "ordinary")
    )
    log_ratios = dict(counts.select("step", log2(p_random / p_ordinary)).collect())
    return TokenModels(
        tuple(log_ratios.get(bigram, 0.0) for bigram in range(_NUM_ASCII_CODES**2))
    )


def build_labelled_samples(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_docs: int = 300,
    n_synthetic: int = 10_000,
) -> DataFrame:
    """Build labelled training samples for an unlabelled corpus.

    Negative samples are the distinct words of about ``sample_docs`` documents (sampled by id hash) in lower, title
    and upper case, plus ``n_synthetic`` identifiers generated from common words. Positive samples are
    ``n_synthetic`` digests encoded in common key formats.
    """
    sampled_df = docs.filter(
        pmod(xxhash64(column(id_col)), lit(max(docs.count(), 1))) < sample_docs
    )
    word_pattern = r"(?<![\w+/-])[A-Za-z][a-z]{2,23}(?![\w+/-])"
    words = sampled_df.select(
        explode(regexp_extract_all(column(text_col), lit(word_pattern), 0)).alias(
            "word"
        )
    ).distinct()
    corpus_samples = words.selectExpr(
        "explode(array(lower(word), initcap(word), upper(word))) AS token",
        "false AS is_random",
    )
    common_words = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    identifier = let(
        array(*[_random_choice(common_words, seed) for seed in range(3)]),
        _generate_identifier,
    )
    key = let(sha2(col("id").cast("string"), 256), _generate_random_key)
    synthetic_samples = docs.sparkSession.range(n_synthetic).select(
        stack(lit(2), identifier, lit(False), key, lit(True)).alias(
            "token", "is_random"
        )
    )
    return corpus_samples.unionByName(synthetic_samples)


def _encode_bigrams(token: Column) -> Column:
    """Encode each alphabet character in ``token`` and its predecessor as one integer; code 0 marks the start."""
    characters = regexp_extract_all(token, lit(TOKEN_CHARACTER), 0)
    return let(
        transform(characters, lambda character: F.ascii(character)),
        lambda codes: transform(
            codes,
            lambda code, i: _NUM_ASCII_CODES * coalesce(get(codes, i - 1), lit(0))
            + code,
        ),
    )


def _random_choice(options: Column, seed: int) -> Column:
    return options[pmod(xxhash64("id", lit(seed)), size(options)).cast("int")]


def _generate_identifier(drawn: Column) -> Column:
    """Build an identifier from three sampled words in a common naming style, sometimes including a number."""
    words = [drawn[i] for i in range(3)]
    styles = [
        concat(*words),
        concat(words[0], *map(initcap, words[1:])),
        concat(*map(initcap, words)),
        upper(concat_ws("_", *words)),
        *[concat_ws(separator, *words) for separator in "_-/"],
    ]
    number = pmod(
        xxhash64("id"), _random_choice(lit([10**digits for digits in (1, 2, 4, 8)]), 3)
    ).cast("string")
    separator = _random_choice(lit(list("_-/")), 4)
    numbered = concat(
        words[0], separator, number, separator, reverse(number), separator, words[1]
    )
    return _random_choice(array(*styles, numbered, concat(styles[1], number)), 5)


def _generate_random_key(hexadecimal: Column) -> Column:
    """Encode a digest as a hexadecimal, base64 or alphanumeric (upper, lower or mixed case) string."""
    base64 = F.base64(unhex(hexadecimal))
    alphanumeric = regexp_replace(base64, "[+/=]", "")
    encodings = [hexadecimal, base64, translate(base64, "+/", "-_"), alphanumeric]
    return _random_choice(
        array(*encodings, upper(hexadecimal), upper(alphanumeric), lower(alphanumeric)),
        6,
    )
