"""Language identification by Bayesian fusion of evidence.

The text gives a likelihood for each language, the markup or metadata declares
one, the address suffix suggests one, and each host has a prior: the languages
of its other documents, smoothed towards those of its domain, and these
towards those of the whole corpus. Priors come from grouped sums over all
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from estateflow.llm.inputs import read_table, utf8
from estateflow.session import materialize

UNKNOWN = "und"
#: The codes of ISO 639-1, and those of ISO 639-2 for languages that have no shorter one. They are known however rare they are.
LANGUAGES = frozenset("""
aa ab ae af ak am an ar as av ay az ba be bg bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo es et eu fa ff fi fj fo fr fy
ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja jv ka kg ki kj kk kl km kn ko kr ks ku kv kw ky la lb lg li ln lo
lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no nr nv ny oc oj om or os pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg sh si sk
sl sm sn so sq sr ss st su sv sw ta te tg th ti tk tl tn to tr ts tt tw ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu
ace ach ada ady afh ain akk ale alt ang anp arc arn arp arw ast awa bal ban bas bej bem bho bik bin bla bra bua bug byn cad car ceb chb chg chk
chm chn cho chp chr chy cnr cop crh csb dak dar del den dgr din doi dsb dua dum dyu efi egy eka elx enm ewo fan fat fil fon frm fro frr frs fur
gaa gay gba gez gil gmh goh gon gor got grb grc gsw gwi hai haw hil hit hmn hsb hup iba ilo inh jbo jpr jrb kaa kab kac kam kaw kbd kha kho kmb
kok kos kpe krc krl kru kum kut lad lah lam lez lol loz lua lui lun luo lus mad mag mai mak man mas mdf mdr men mga mic min mnc mni moh mos mus
mwl mwr myv nap nds new nia niu nog non nqo nso nwc nym nyn nyo nzi osa ota pag pal pam pap pau peo phn pon pro raj rap rar rom rup sad sah sam
sas sat scn sco sel sga shn sid sma smj smn sms snk sog srn srr suk sus sux syc syr tem ter tet tig tiv tkl tlh tli tmh tog tpi tsi tum tvl tyv
udm uga umb vai vot wal war was xal yao yap zap zbl zen zgh zun zza
""".split())
#: Any other declared name is known once so many documents declare it, whatever the size of the corpus.
LEAST_DOCUMENTS = 3
#: Three-byte strings are counted in so many buckets.
BUCKETS = 4096
#: What a bucket counts in a language before any text.
NEVER_SEEN = 0.5
#: Neighbouring three-byte strings overlap, so each counts for a third.
TEXT_WEIGHT = 1 / 3
#: How often a declaration and an address suffix are right.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.7
#: Documents that a parent's prior counts for.
PRIOR_DOCUMENTS = 20.0
UNKNOWN_PRIOR = 0.001
LEAST_CONFIDENCE = 0.5
CHUNK_BYTES = 4_000_000

#: Languages that country suffixes of addresses suggest. Countries with several main languages, and suffixes sold for any use, suggest none.
SUFFIX_LANGUAGES = {suffix: language for language, suffixes in {
    "ar": "ae bh eg iq jo kw om qa sa sd sy ye", "az": "az", "bg": "bg", "bn": "bd", "cs": "cz", "da": "dk", "de": "at de li", "el": "gr",
    "en": "au bb bs gh gy ie jm ng nz tt uk us", "es": "ar bo cl cr cu do ec es gt hn mx ni pa pe sv uy ve", "et": "ee", "fa": "ir", "fi": "fi",
    "fr": "bf bj ci fr ga gf gp mc mq ne re sn tg", "he": "il", "hr": "hr", "hu": "hu", "hy": "am", "id": "id", "is": "is", "it": "it sm va",
    "ja": "jp", "ka": "ge", "km": "kh", "ko": "kp kr", "lt": "lt", "lv": "lv", "mk": "mk", "mn": "mn", "ms": "my", "my": "mm", "ne": "np", "nl": "nl sr",
    "no": "no", "pl": "pl", "pt": "ao br cv mz pt", "ro": "md ro", "ru": "ru su", "sk": "sk", "sl": "si", "sq": "al", "sr": "rs", "sv": "se",
    "th": "th", "tr": "tr", "uk": "ua", "uz": "uz", "vi": "vn", "zh": "cn hk mo tw",
}.items() for suffix in suffixes.split()}

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def _buckets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each three-byte string of a text, and whether its middle is part of a word."""
    data = np.frombuffer(text.translate(_LETTERS), np.uint8).astype(np.uint32)
    triple = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    return triple * np.uint32(2654435761) >> np.uint32(20), data[1:-1] != 32


class Profiles(NamedTuple):
    """Known languages, and how often each bucket occurs in each with its log probability; the last row is for text in none of them."""

    languages: list[str]
    table: np.ndarray
    weights: np.ndarray

    def score(self, text: bytes, declared: str | None) -> np.ndarray:
        """Log likelihood of a text in each language, up to a constant.

        The text itself is left out of the profile of its declared language:
        else a wrong declaration of a rare language would confirm itself.
        """
        counts = np.zeros(BUCKETS)
        for at in range(0, len(text) - 2, CHUNK_BYTES):
            bucket, inside = _buckets(text[at:at + CHUNK_BYTES + 2])
            counts += np.bincount(bucket[inside], minlength=BUCKETS)
        scores = self.weights @ counts
        if declared in self.languages:
            own = self.languages.index(declared)
            others = np.maximum(self.table[own] - counts, NEVER_SEEN)
            scores[own] = np.log(others / others.sum()) @ counts
        return scores * TEXT_WEIGHT


def language_code(declared: Column) -> Column:
    """The language of a tag such as ``en-US``, in lower case; empty becomes null."""
    return F.nullif(F.lower(F.regexp_extract(declared, "^\\s*([A-Za-z]+)", 1)), F.lit(""))


def markup_language(html: Column) -> Column:
    """The ``lang`` attribute of a page's ``html`` element."""
    return F.nullif(F.regexp_extract(html, "(?i)<html[^>]*\\blang\\s*=\\s*[\"']?([A-Za-z-]+)", 1), F.lit(""))


def markup_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments and tags."""
    return F.regexp_replace(F.regexp_replace(html, "(?is)<(script|style)\\b.*?</\\1>|<!--.*?-->", " "), "<[^>]*>", " ")


def fit_profiles(docs: DataFrame, text_col: str, declared_col: str) -> Profiles:
    """Language profiles of all texts that declare a known language, by grouped sums.

    A profile takes 64 kB, so memory grows with the number of languages, not
    with that of the documents.
    """
    named = docs.select(F.col(text_col).alias("text"), language_code(F.col(declared_col)).alias("language")).filter("text is not null and language is not null")
    known = F.col("language").isin(*LANGUAGES) | (F.col("count") >= LEAST_DOCUMENTS)
    languages = sorted(r[0] for r in named.groupBy("language").count().filter(known).collect())
    number = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(utf8(batch["text"]), batch["language"].to_pylist(), strict=True):
                if (k := number.get(language)) is not None:
                    total = sums.setdefault(k, np.zeros(BUCKETS, np.int64))
                    for at in range(0, len(text) - 2, CHUNK_BYTES):
                        bucket, inside = _buckets(text[at:at + CHUNK_BYTES + 2])
                        total += np.bincount(bucket[inside], minlength=BUCKETS)
        for k, total in sums.items():
            bucket = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(bucket), k)), pa.array(bucket), pa.array(total[bucket])], ["language", "bucket", "n"])

    sums = named.mapInArrow(count, "language bigint, bucket bigint, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    table = np.full((len(languages) + 1, BUCKETS), NEVER_SEEN)
    table[sums["language"].to_numpy(), sums["bucket"].to_numpy()] += sums["n"].to_numpy()
    return Profiles(languages, table, np.log(table / table.sum(axis=1, keepdims=True)))


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def host_priors(scored: DataFrame, classes: int) -> tuple[DataFrame, list[float]]:
    """The prior of each host (``host``, ``prior``) and that of the corpus.

    ``scored`` has ``host``, ``domain`` and ``belief``, the probability of each
    language by the text alone.
    """
    sums = [F.sum(F.col("belief")[k]).alias(f"s{k}") for k in range(classes)]
    hosts = materialize(scored.groupBy("host", "domain").agg(*sums).select("host", "domain", F.array(*[f"s{k}" for k in range(classes)]).alias("belief")))
    domains = hosts.groupBy("domain").agg(*sums).select("domain", F.array(*[f"s{k}" for k in range(classes)]).alias("domain_belief"))
    whole = np.array([v or 0.0 for v in hosts.agg(*sums).first()]) + 1
    whole[-1] = UNKNOWN_PRIOR * whole.sum()
    corpus = [float(v) for v in whole / whole.sum()]

    def smoothed(belief: Column, parent: Column) -> Column:
        n = F.aggregate(belief, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(belief, parent, lambda own, above: (own + above * PRIOR_DOCUMENTS) / (n + PRIOR_DOCUMENTS))

    joined = hosts.filter("host is not null").join(domains, "domain").withColumn("parent", smoothed(F.col("domain_belief"), F.array(*map(F.lit, corpus))))
    return materialize(joined.select("host", smoothed(F.col("belief"), F.col("parent")).alias("prior"))), corpus


def identify_languages(docs: DataFrame, text_col: str = "text", declared_col: str = "lang", host_col: str = "source") -> DataFrame:
    """``docs`` with ``language``, ``confidence`` and ``accepted``.

    ``host_col`` holds the host a document comes from: its last two labels
    name the domain, its last label the address suffix. ``language`` is the
    most probable known language, or ``und`` for text unlike any of them.
    Documents of a known language with a probability of one half or more are
    accepted. Each declared language of ``LANGUAGES`` is known, however rare.

    Null or empty texts are judged by the other evidence, null or unknown
    declarations count for nothing, and a null host has the prior of the
    corpus. If no document declares a language, every language is ``und`` and
    nothing is accepted. Columns of the added names are replaced.
    """
    profiles = fit_profiles(docs, text_col, declared_col)
    if not profiles.languages:
        return docs.withColumns({"language": F.lit(UNKNOWN), "confidence": F.lit(0.0), "accepted": F.lit(False)})
    languages = profiles.languages
    names = [*languages, UNKNOWN]
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("array<double>")
    def text_scores(texts: pa.Array, declared: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t, d) for t, d in zip(utf8(texts), declared.to_pylist(), strict=True)], pa.list_(pa.float64()))

    @arrow_udf("array<double>")
    def belief(scores: pa.Array) -> pa.Array:
        return pa.array(list(_softmax(np.array(scores.to_pylist()).reshape(-1, len(names)))), pa.list_(pa.float64()))

    @arrow_udf("struct<language:string,confidence:double>")
    def fuse(scores: pa.Array, priors: pa.Array, declared: pa.Array, suffixes: pa.Array) -> pa.Array:
        total = np.array(scores.to_pylist()).reshape(-1, len(names)) + np.log(np.array(priors.to_pylist()).reshape(-1, len(names)))
        for claims, right in ((declared.to_pylist(), DECLARED_RIGHT), ([SUFFIX_LANGUAGES.get(s) for s in suffixes.to_pylist()], SUFFIX_RIGHT)):
            for row, claim in enumerate(claims):
                if claim in languages:
                    total[row] += np.log(np.where(np.array(names) == claim, right, (1 - right) / len(languages)))
        chance = _softmax(total)
        best = chance.argmax(axis=1)
        return pa.array([{"language": names[b], "confidence": c[b]} for b, c in zip(best, chance, strict=True)],
                        pa.struct([("language", pa.string()), ("confidence", pa.float64())]))

    host = F.lower(F.col(host_col))
    labels = F.split(host, "\\.")
    placed = docs.withColumns({"_host": host, "_domain": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")})
    scored = placed.withColumn("_scores", text_scores(text_col, language_code(F.col(declared_col))))
    priors, corpus = host_priors(scored.select(F.col("_host").alias("host"), F.col("_domain").alias("domain"), belief("_scores").alias("belief")), len(names))
    joined = scored.join(priors.select(F.col("host").alias("_host"), F.col("prior").alias("_prior")), "_host", "left")
    prior = F.coalesce("_prior", F.array(*map(F.lit, corpus)))
    fused = joined.withColumn("_fused", fuse("_scores", prior, language_code(F.col(declared_col)), F.element_at(F.split("_host", "\\."), -1)))
    return fused.withColumns({"language": F.col("_fused.language"), "confidence": F.col("_fused.confidence")}).withColumn(
        "accepted", (F.col("language") != UNKNOWN) & (F.col("confidence") >= LEAST_CONFIDENCE)).drop(
        "_host", "_domain", "_scores", "_prior", "_fused")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by its text, its declared language and its source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return identify_languages(docs).select("doc_id", F.col("lang").alias("declared"), "language", "confidence", "accepted")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, by its text, its markup and its address."""
    pages = read_table(spark, folder, "pages").select(
        "page_id", markup_text(F.col("html")).alias("text"), markup_language(F.col("html")).alias("lang"), F.expr("try_parse_url(url, 'HOST')").alias("host"))
    return identify_languages(pages, host_col="host").select("page_id", F.col("lang").alias("declared"), "language", "confidence", "accepted")
