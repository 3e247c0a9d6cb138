"""Collection campaigns: the randomisation settings their devices used, and their checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeprivacy.settings import SAME_PROBABILITY, Estimation, Noise, SettingsError


def flip_probability() -> Column:
    """q: the campaign's flip_prob, or e^-epsilon when it is null."""
    return F.coalesce(F.col("flip_prob"), F.exp(-F.col("epsilon")))


def _strictly_inside(c: Column) -> Column:
    return (c > 0) & (c < 1)


def campaign_checks(campaigns: DataFrame, districts: DataFrame) -> DataFrame:
    """(campaign_id, q, valid, reason): the first failed check, or null when the settings are usable.

    Checks in order: p_range, q_range, p_equals_q, domain_size (1 to the number
    of districts) and limits (threshold and max_iterations not negative).
    """
    n_districts = districts.count()
    q = flip_probability()
    p = F.col("keep_prob")
    reason = (
        F.when(~_strictly_inside(p) | p.isNull(), F.lit("p_range"))
        .when(~_strictly_inside(q) | q.isNull(), F.lit("q_range"))
        .when(F.abs(p - q) < SAME_PROBABILITY, F.lit("p_equals_q"))
        .when(
            F.col("domain_size").isNull()
            | (F.col("domain_size") < 1)
            | (F.col("domain_size") > F.lit(n_districts)),
            F.lit("domain_size"),
        )
        .when(
            (F.col("threshold") < 0)
            | (F.col("max_iterations") < 0)
            | F.col("threshold").isNull()
            | F.col("max_iterations").isNull(),
            F.lit("limits"),
        )
    )
    return campaigns.select(
        "campaign_id",
        q.alias("q"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def campaign_privacy_loss(campaigns: DataFrame) -> DataFrame:
    """Privacy spent per endpoint, |ln(p(1-q) / (q(1-p)))|, and per trip (both ends reported)."""
    q = flip_probability()
    p = F.col("keep_prob")
    usable = _strictly_inside(p) & _strictly_inside(q)
    loss = F.when(usable, F.abs(F.log(p * (1 - q) / (q * (1 - p)))))
    return campaigns.select(
        "campaign_id",
        q.alias("q"),
        loss.alias("per_endpoint_loss"),
        (loss * 2).alias("per_trip_loss"),
    )


@dataclass(frozen=True)
class Campaign:
    """One campaign's settings as the estimator uses them."""

    campaign_id: int
    domain_size: int
    noise: Noise
    estimation: Estimation


def campaign_settings(campaigns: DataFrame, campaign_id: int) -> Campaign:
    """Settings of one campaign; raises when it does not exist."""
    rows = campaigns.where(F.col("campaign_id") == campaign_id).limit(2).collect()
    if not rows:
        raise SettingsError(f"no campaign {campaign_id}")
    return _as_campaign(rows[0])


def usable_campaigns(campaigns: DataFrame, districts: DataFrame) -> list[Campaign]:
    """Settings of every campaign that passes campaign_checks."""
    checked = campaign_checks(campaigns, districts).where("valid").select("campaign_id")
    rows = campaigns.join(checked, "campaign_id", "left_semi").orderBy("campaign_id").collect()
    return [_as_campaign(r) for r in rows]


def _as_campaign(row) -> Campaign:
    return Campaign(
        campaign_id=int(row["campaign_id"]),
        domain_size=int(row["domain_size"]) if row["domain_size"] is not None else 0,
        noise=Noise(p=row["keep_prob"], epsilon=row["epsilon"], q=row["flip_prob"]),
        estimation=Estimation(threshold=row["threshold"], max_iterations=row["max_iterations"]),
    )
