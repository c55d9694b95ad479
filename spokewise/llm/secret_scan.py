"""Finding credentials, and judging each by who holds it across the whole corpus.

A string that many owners have in their repositories was copied from a manual. One that a single
owner has, however often, is likely to be real. Everything here runs as SQL functions, and only
hashes of the candidates are ever stored or shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.documents import text_or_empty
from spokewise.llm.groups import with_salted_totals
from spokewise.llm.runtime import materialize


@dataclass(frozen=True)
class SecretRule:
    """A shape of credential: the secret is ``group`` of ``pattern`` and ends with the match."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Always reported, whoever holds them.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Reported only when judged live or shared: well-known vendor prefixes, and long mixed strings.
OWNER_SCOPED_RULES = (
    SecretRule(
        "vendor",
        r"(?<![\w-])(?:gh[opsur]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}",
    ),
    SecretRule("opaque", r"(?<!\w)(?=\w{32})(?=\w*[A-Z])(?=\w*[a-z])(?=\w*\d)\w+"),
)
SECRET_RULES = BASE_RULES + OWNER_SCOPED_RULES

# What people write where a real credential is meant to go.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx|123456"
)
MIN_DISTINCT_CHARACTERS = 5


def find_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    doc_id: str = "doc_id",
    text: str = "text",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """``doc_id`` and ``findings`` for every row, ordered by start and then as in ``KINDS``.

    A finding has ``kind``, ``start`` and ``end`` (code points, end exclusive), the secret's
    ``sha256``, its ``n_repositories`` and ``n_owners`` in the corpus, and a ``verdict``:

    * ``example``: at least ``example_owners`` owners and ``example_repositories`` repositories;
    * ``placeholder``: it does not look like a generated credential;
    * ``live``: one owner has it;
    * ``shared``: a few owners have it, as after a fork.

    ``start`` is that of the secret, and ``match_start`` that of the whole match, which in an
    assignment begins with the name.

    Matches of a kind are leftmost and do not overlap; different kinds may. All null owners count as
    one, as do an owner's null repositories, and repeated rows add to neither count. Null and empty
    texts have no findings. Other columns are ignored, and no rows give no rows.
    """
    scanned = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(doc_id).alias("doc_id"),
            F.struct(F.col(owner).alias("name")).alias("owner"),
            F.struct(F.col(repository).alias("name")).alias("repository"),
            F.concat(
                *[_matches(text_or_empty(text), kind) for kind in SECRET_RULES]
            ).alias("matches"),
        )
    )
    counted = with_salted_totals(
        _extract_candidates(scanned),
        "sha256",
        spread_by="row",
        n_owners=F.count_distinct("owner"),
        n_repositories=F.count_distinct("owner", "repository"),
    )
    owners = F.col("n_owners")
    repositories = F.col("n_repositories")
    verdict = (
        F.when(
            (owners >= example_owners) & (repositories >= example_repositories),
            "example",
        )
        .when(~F.col("looks_live"), "placeholder")
        .when(owners == 1, "live")
        .otherwise("shared")
    )
    kind = F.get(F.lit([kind.name for kind in SECRET_RULES]), "kind_no").alias("kind")
    judgement = [repositories, owners, verdict.alias("verdict")]
    finding = F.struct(kind, "start", "end", "sha256", *judgement, "match_start")
    in_order = F.sort_array(
        F.collect_list(F.struct("start", "kind_no", finding.alias("finding")))
    )
    findings = (
        counted.where(
            (F.col("kind_no") < len(BASE_RULES)) | verdict.isin("live", "shared")
        )
        .groupBy("row")
        .agg(in_order["finding"].alias("findings"))
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _matches(text: Column, kind: SecretRule) -> Column:
    """A kind's matches, each with the ``step`` from the end of the one before to its own end."""

    def describe(match: Column, gap: Column) -> Column:
        secret = (
            F.regexp_extract(match, kind.pattern, kind.group) if kind.group else match
        )
        varied = (
            F.size(F.array_distinct(F.split(secret, ""))) >= MIN_DISTINCT_CHARACTERS
        )
        described = F.struct(
            F.lit(SECRET_RULES.index(kind)).alias("kind_no"),
            (F.length(gap) + F.length(match)).alias("step"),
            F.length(secret).alias("length"),
            F.length(match).alias("match_length"),
            F.sha2(secret, 256).alias("sha256"),
            (varied & ~secret.rlike(PLACEHOLDER_PATTERN)).alias("looks_live"),
        )
        return F.when(match.isNotNull(), described)

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    described = F.array_compact(
        F.zip_with(matches, F.split(text, kind.pattern), describe)
    )
    return F.when(text.rlike(kind.pattern), described).otherwise(F.array())


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """One row per match that is long enough, with its place in the text."""
    matches = scanned.select("*", F.posexplode("matches").alias("number", "match"))
    end = F.sum("step").over(Window.partitionBy("row", "kind_no").orderBy("number"))
    min_length = F.get(F.lit([kind.min_length for kind in SECRET_RULES]), "kind_no")
    return (
        matches.select("row", "owner", "repository", "number", "match.*")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .where(F.col("length") >= min_length)
    )
