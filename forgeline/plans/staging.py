"""Silver models: typed, flat, latest version of each key.

Each model reads one bronze log, parses the payload once into a variant
(unwrapping twice-encoded payloads), pulls the fields it needs with the
scalar-only rule, applies guarded casts, and keeps the latest version per key.

Ordering of versions (newest first):

* repositories, per ``repo_name``: ``ingested_at`` desc, payload ``updated_at``
  desc with NULLs last, payload text asc.  The winner is dropped when it has no
  usable id, even if an older version had one: a deleted repository disappears.
* commits, per sha across repositories: ``ingested_at`` desc, ``repo_name`` asc,
  payload text asc.  A sha fetched under two repositories (a fork) is kept once.
* pull requests, per numeric id: ``ingested_at`` desc, ``updated_at`` desc with
  NULLs last, ``repo_name`` asc, payload text asc.
* reviews and review comments, per numeric event id: as commits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.functions.casts import safe_long, safe_timestamp
from forgeline.functions.json import json_scalar, unwrapped_text
from forgeline.operators.dedup import latest_per_key, rank_within_key

# Payload paths read by staging: (column, JSON path, type).
REPOSITORY_FIELDS = (
    ("repo_id", "$.id", "long"),
    ("repository_name", "$.name", "text"),
    ("full_name", "$.full_name", "text"),
    ("owner_name", "$.owner.login", "text"),
    ("description", "$.description", "text"),
    ("stars_count", "$.stargazers_count", "long"),
    ("forks_count", "$.forks_count", "long"),
    ("open_issues_count", "$.open_issues_count", "long"),
    ("primary_language", "$.language", "text"),
    ("created_at", "$.created_at", "timestamp"),
    ("updated_at", "$.updated_at", "timestamp"),
)
COMMIT_FIELDS = (
    ("commit_sha", "$.sha", "text"),
    ("commit_author_name", "$.commit.author.name", "text"),
    ("author_login", "$.author.login", "text"),
    ("author_email", "$.commit.author.email", "text"),
    ("commit_date", "$.commit.author.date", "timestamp"),
    ("commit_message", "$.commit.message", "text"),
)
PULL_REQUEST_FIELDS = (
    ("pr_id", "$.id", "long"),
    ("pr_number", "$.number", "long"),
    ("title", "$.title", "text"),
    ("state", "$.state", "text"),
    ("user_login", "$.user.login", "text"),
    ("created_at", "$.created_at", "timestamp"),
    ("updated_at", "$.updated_at", "timestamp"),
    ("closed_at", "$.closed_at", "timestamp"),
    ("merged_at", "$.merged_at", "timestamp"),
)
PULL_REQUEST_EVENT_FIELDS = (
    ("event_id", "$.id", "long"),
    ("event_type", "$.type", "text"),
    ("pr_id", "$.payload.pull_request.id", "long"),
    ("actor_login", "$.actor.login", "text"),
    ("review_state", "$.payload.review.state", "text"),
    ("created_at", "$.created_at", "timestamp"),
)
FIELDS_OF_ENTITY = {
    "repositories": REPOSITORY_FIELDS,
    "commits": COMMIT_FIELDS,
    "pull_requests": PULL_REQUEST_FIELDS,
}

# Placeholders used when the author is unknown.
UNKNOWN_COMMIT_AUTHOR = "Unknown Author"
UNKNOWN_PR_AUTHOR = "Unknown"
UNKNOWN_ACTOR = "Unknown"
UNKNOWN_OWNER = "Unknown"

STG_REPOSITORIES_COLUMNS = (
    "repo_id", "repo_name", "repository_name", "full_name", "owner_name", "description",
    "stars_count", "forks_count", "open_issues_count", "primary_language",
    "created_at", "updated_at", "staged_at",
)
STG_COMMITS_COLUMNS = (
    "commit_sha", "repo_name", "author_name", "author_email", "commit_date", "commit_message", "staged_at",
)
STG_PULL_REQUESTS_COLUMNS = (
    "pr_id", "repo_name", "pr_number", "title", "state", "author_username", "is_merged",
    "created_at", "updated_at", "closed_at", "merged_at", "staged_at",
)
STG_PULL_REQUEST_EVENTS_COLUMNS = (
    "event_id", "repo_name", "event_type", "pr_id", "actor_username", "review_state", "created_at", "staged_at",
)


def typed_field(v: Column, path: str, kind: str) -> Column:
    """A payload field under the staging rules for its type."""
    return typed_text(json_scalar(v, path), kind)


def typed_text(text: Column, kind: str) -> Column:
    """Field text converted under the staging rule for its type."""
    if kind == "long":
        return safe_long(text)
    if kind == "timestamp":
        return safe_timestamp(text)
    return text


def with_payload(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Envelope plus ``payload_text`` (unwrapped) and ``payload`` (its variant), and the columns in ``also``."""
    unwrapped = raw.select(*also, "repo_name", "ingested_at", unwrapped_text(F.col("raw_payload")).alias("payload_text"))
    return unwrapped.withColumn("payload", F.try_parse_json("payload_text"))


def extract_fields(raw: DataFrame, fields, keep_text: tuple[str, ...] = (), also: Sequence[str] = ()) -> DataFrame:
    """Envelope, payload text and one typed column per field, and the columns in ``also``.

    ``keep_text`` names fields whose untyped text is also kept, as
    ``<column>_text``, for rules that look at the raw value.

    Three projections and a generator: the payload is parsed once; each
    field's text is extracted once; the texts are converted to their types
    (the conversions refer to a text several times, so it must already be a
    column rather than an expression recomputed in every branch).  The
    finished columns then pass through a one-row ``inline`` generator, so
    filters on them (such as "has a key") stay above it instead of being
    pushed into the scan, where they would parse every payload again.
    """
    parsed = with_payload(raw, also)
    v = F.col("payload")
    texts = parsed.select(
        *also, "repo_name", "ingested_at", "payload_text",
        *[json_scalar(v, path).alias(f"{name}_text") for name, path, _ in fields],
    )
    names = [name for name, _, _ in fields] + [f"{name}_text" for name, _, _ in fields if name in keep_text]
    typed = texts.select(
        *also, "repo_name", "ingested_at", "payload_text",
        *[typed_text(F.col(f"{name}_text"), kind).alias(name) for name, _, kind in fields],
        *[F.col(f"{name}_text") for name, _, _ in fields if name in keep_text],
    )
    return typed.select(
        *also, "repo_name", "ingested_at", "payload_text", F.inline(F.array(F.struct(*[F.col(n) for n in names])))
    )


# ---------------------------------------------------------------- repositories

def parse_repositories(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every bronze repository row with typed fields and fallbacks applied."""
    parsed = extract_fields(raw, REPOSITORY_FIELDS, also=also)
    return parsed.withColumn("full_name", F.coalesce("full_name", "repo_name")).withColumn(
        "owner_name", F.coalesce("owner_name", F.lit(UNKNOWN_OWNER))
    )


def repository_order() -> tuple[Column, ...]:
    """Newest first: ``ingested_at`` desc, ``updated_at`` desc (NULLs last), payload text asc."""
    return (F.col("ingested_at").desc(), F.col("updated_at").desc_nulls_last(), F.col("payload_text").asc())


def stg_repositories(raw_repositories: DataFrame) -> DataFrame:
    """Latest snapshot per ``repo_name``; dropped when that snapshot has no usable id.

    The id filter runs after the ranking on purpose: an older good snapshot
    never stands in for a newer broken one.
    """
    latest = latest_per_key(
        parse_repositories(raw_repositories), ["repo_name"], repository_order(), keep=F.col("repo_id").isNotNull()
    )
    return latest.select(
        *STG_REPOSITORIES_COLUMNS[:-1], F.col("ingested_at").alias("staged_at")
    )


# --------------------------------------------------------------------- commits

def parse_commits(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every bronze commit row with typed fields and the author fallback chain."""
    parsed = extract_fields(raw, COMMIT_FIELDS, also=also)
    return parsed.withColumn(
        "author_name", F.coalesce("commit_author_name", "author_login", F.lit(UNKNOWN_COMMIT_AUTHOR))
    )


def commit_order() -> tuple[Column, ...]:
    """Newest first: ``ingested_at`` desc, ``repo_name`` asc, payload text asc."""
    return (F.col("ingested_at").desc(), F.col("repo_name").asc(), F.col("payload_text").asc())


def stg_commits(raw_commits: DataFrame) -> DataFrame:
    """Latest version of each commit sha across all repositories."""
    latest = latest_per_key(
        parse_commits(raw_commits), ["commit_sha"], commit_order(), keep=F.col("commit_sha").isNotNull()
    )
    return latest.select(*STG_COMMITS_COLUMNS[:-1], F.col("ingested_at").alias("staged_at"))


# --------------------------------------------------------------- pull requests

def parse_pull_requests(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every bronze PR row with typed fields, author fallback and merge flag.

    ``is_merged`` looks at the untyped ``merged_at``: any present value, even
    one that is not a valid time, marks the PR merged.
    """
    parsed = extract_fields(raw, PULL_REQUEST_FIELDS, keep_text=("merged_at",), also=also)
    return parsed.withColumn(
        "author_username", F.coalesce("user_login", F.lit(UNKNOWN_PR_AUTHOR))
    ).withColumn("is_merged", F.col("merged_at_text").isNotNull())


def pull_request_order() -> tuple[Column, ...]:
    """Newest first: ``ingested_at`` desc, ``updated_at`` desc (NULLs last), ``repo_name`` asc, payload text asc."""
    return (
        F.col("ingested_at").desc(),
        F.col("updated_at").desc_nulls_last(),
        F.col("repo_name").asc(),
        F.col("payload_text").asc(),
    )


def stg_pull_requests(raw_pull_requests: DataFrame) -> DataFrame:
    """Latest version of each numeric PR id across all repositories."""
    latest = latest_per_key(
        parse_pull_requests(raw_pull_requests), ["pr_id"], pull_request_order(), keep=F.col("pr_id").isNotNull()
    )
    return latest.select(*STG_PULL_REQUESTS_COLUMNS[:-1], F.col("ingested_at").alias("staged_at"))


def ranked_pull_requests(raw_pull_requests: DataFrame) -> DataFrame:
    """Keyed PR rows with their rank among the versions of the same id."""
    keyed = parse_pull_requests(raw_pull_requests).where(F.col("pr_id").isNotNull())
    return rank_within_key(keyed, ["pr_id"], pull_request_order())


# ------------------------------------------------------------ review events

def stg_pull_request_events(raw_pull_request_events: DataFrame) -> DataFrame:
    """Latest version of each review and review comment, also of those whose pull request is unknown.

    States come in either case and are kept in lower case; comments have none.
    """
    parsed = extract_fields(raw_pull_request_events, PULL_REQUEST_EVENT_FIELDS).withColumns({
        "actor_username": F.coalesce("actor_login", F.lit(UNKNOWN_ACTOR)),
        "review_state": F.lower("review_state"),
    })
    latest = latest_per_key(parsed, ["event_id"], commit_order(), keep=F.col("event_id").isNotNull())
    return latest.select(*STG_PULL_REQUEST_EVENTS_COLUMNS[:-1], F.col("ingested_at").alias("staged_at"))
