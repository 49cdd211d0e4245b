"""The five response contracts that model answers are held to.

A contract is a tree of nodes:

* ``S`` string, ``N`` number, ``B`` boolean;
* ``enum(...)`` a string from a fixed, case-sensitive list;
* ``arr(node)`` an array whose every element meets ``node``;
* ``obj(required=..., optional=...)`` an object with named fields.

The same trees drive payload validation (``operators.validate``), the JSON
Schema sent to model backends and the documents the built-in deterministic
backend produces.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Node:
    kind: str  # string | number | boolean | enum | array | object
    values: tuple[str, ...] = ()
    item: "Node | None" = None
    fields: dict[str, tuple["Node", bool]] = field(default_factory=dict)


S = Node("string")
N = Node("number")
B = Node("boolean")


def enum(*values: str) -> Node:
    return Node("enum", values=tuple(values))


def arr(item: Node) -> Node:
    return Node("array", item=item)


def obj(required: dict[str, Node] | None = None, optional: dict[str, Node] | None = None) -> Node:
    f = {k: (v, True) for k, v in (required or {}).items()}
    f.update({k: (v, False) for k, v in (optional or {}).items()})
    return Node("object", fields=f)


# Brand sentiment: brands seen or heard in a video, with sentiment, role and
# visibility.  Enum values as the sentiment model is asked to return them.
SENTIMENT = obj(
    required={
        "primary_brand": S,
        "overall_sentiment": enum("very_positive", "positive", "neutral", "negative", "very_negative"),
        "sentiment_confidence": N,
        "brands_detected": arr(
            obj(
                required={
                    "brand_name": S,
                    "sentiment": enum("positive", "neutral", "negative"),
                    "role": enum("primary", "competitor", "incidental"),
                    "visibility_types": arr(S),
                    "sentiment_drivers": arr(S),
                },
                optional={"screen_time_pct": N},
            )
        ),
        "competitive_positioning": S,
        "key_visual_cues": arr(S),
        "key_audio_cues": arr(S),
        "target_audience_inferred": S,
        "content_category": S,
    }
)

# Product trends: products in use, emerging trends, creator profile and a
# campaign score (no range is given for the score).
TRENDS = obj(
    required={
        "products_identified": arr(
            obj(
                required={"product_name": S, "category": S, "usage_context": S, "is_sponsored": B},
                optional={"brand": S, "novel_use_case": B, "novel_use_description": S},
            )
        ),
        "emerging_trends": arr(
            obj(
                required={
                    "trend_name": S,
                    "trend_category": enum("aesthetic", "behavioral", "product_usage", "lifestyle", "cultural"),
                    "confidence": enum("low", "medium", "high"),
                    "evidence": S,
                }
            )
        ),
        "creator_demographics": obj(
            optional={"estimated_age_range": S, "lifestyle_signals": arr(S), "setting": S, "content_style": S}
        ),
        "campaign_opportunity_score": N,
        "campaign_angle_suggestion": S,
    }
)

# Sponsored-content compliance: placement, tone, disclosure, safety flags and
# an approval recommendation; brand_safety_score is asked for on 1-10.
COMPLIANCE = obj(
    required={
        "brand_placement_quality": enum("excellent", "good", "acceptable", "poor", "hidden"),
        "messaging_alignment": enum("fully_aligned", "mostly_aligned", "partially_aligned", "misaligned"),
        "tone_assessment": obj(
            required={"creator_tone": S, "tone_brand_fit": enum("excellent", "good", "fair", "poor")},
            optional={"tone_notes": S},
        ),
        "disclosure_compliance": obj(
            required={"disclosure_present": B, "ftc_compliant": B},
            optional={"disclosure_type": S, "disclosure_timing": S},
        ),
        "safety_flags": arr(
            obj(
                required={
                    "flag_type": enum(
                        "profanity", "competitor_mention", "controversial_topic", "off_brand_imagery",
                        "alcohol", "violence", "sexual_content", "political",
                    ),
                    "severity": enum("low", "medium", "high", "critical"),
                    "description": S,
                },
                optional={"timestamp_approx": S},
            )
        ),
        "brand_safety_score": N,
        "approval_recommendation": enum("approve", "approve_with_edits", "reject", "escalate"),
    },
    optional={"brand_placement_timing_seconds": arr(N), "required_edits": arr(S)},
)

# Content moderation: nothing is required.
MODERATION = obj(
    optional={
        "overall_safety_rating": enum("safe", "low_risk", "medium_risk", "high_risk", "unsafe"),
        "harmful_content_detected": B,
        "moderation_categories": obj(
            optional={
                "violence": enum("none", "mild", "moderate", "severe"),
                "sexual_content": enum("none", "suggestive", "explicit"),
                "hate_speech": enum("none", "mild", "moderate", "severe"),
                "self_harm": enum("none", "referenced", "depicted"),
                "dangerous_activities": enum("none", "mild", "moderate", "severe"),
                "substance_use": enum("none", "referenced", "depicted", "promoted"),
                "profanity": enum("none", "mild", "moderate", "heavy"),
                "misinformation_risk": enum("none", "low", "medium", "high"),
                "child_safety": enum("safe", "concern", "violation"),
            }
        ),
        "flagged_moments": arr(
            obj(optional={"timestamp_approx": S, "category": S, "severity": S, "description": S})
        ),
        "platform_suitability": obj(
            optional={"youtube": B, "tiktok": B, "instagram": B, "facebook": B, "linkedin": B}
        ),
        "age_rating": enum("all_ages", "13_plus", "16_plus", "18_plus"),
        "moderation_action": enum("approve", "flag_for_review", "restrict", "remove"),
    }
)

# Brand mentions in a transcript, paid or organic.
MENTIONS = obj(
    required={
        "brand_mentions": arr(
            obj(
                required={
                    "brand_name": S,
                    "sentiment": enum("positive", "neutral", "negative", "mixed"),
                    "mention_type": enum("organic", "paid", "unknown"),
                    "mention_context": S,
                },
                optional={"product_category": S, "mention_count": N, "sentiment_reasoning": S},
            )
        ),
        "total_brands_identified": N,
        "transcript_summary": S,
        "marketing_insights": obj(
            optional={
                "content_category": S,
                "key_themes": arr(S),
                "paid_mention_count": N,
                "organic_mention_count": N,
            }
        ),
    }
)

CONTRACTS = {
    "sentiment": SENTIMENT,
    "trends": TRENDS,
    "compliance": COMPLIANCE,
    "moderation": MODERATION,
    "mentions": MENTIONS,
}


def json_schema(node: Node) -> dict:
    """The contract as a JSON Schema, for model backends that accept one."""
    if node.kind == "string":
        return {"type": "string"}
    if node.kind == "number":
        return {"type": "number"}
    if node.kind == "boolean":
        return {"type": "boolean"}
    if node.kind == "enum":
        return {"type": "string", "enum": list(node.values)}
    if node.kind == "array":
        return {"type": "array", "items": json_schema(node.item)}
    return {
        "type": "object",
        "properties": {k: json_schema(v) for k, (v, _) in node.fields.items()},
        "required": [k for k, (_, r) in node.fields.items() if r],
    }
