"""Schemas for the two record kinds in a forum dump: submissions and comments."""

from __future__ import annotations

from dataclasses import dataclass

SUBMISSION = "submission"
COMMENT = "comment"

# Minimum and maximum value of each integer field type.
INTEGER_RANGES = {
    "int32": (-(2**31), 2**31 - 1),
    "int64": (-(2**63), 2**63 - 1),
    "uint64": (0, 2**64 - 1),
}

# Timestamp fields that are present in every record and stored in the tables.
TIME_FIELDS = ("created_utc", "edited", "retrieved_on")


@dataclass(frozen=True, eq=False)
class RecordFormat:
    """A strict schema that maps each allowed JSON field to its type.

    Besides the integer types there are ``string``, ``boolean``, ``array``, ``anything``,
    ``time`` (a number, string or boolean) and ``string_or_int64``. An optional field may be
    absent or null; a required one may be null only if its type is ``anything``.
    """

    kind: str
    required: dict[str, str]
    optional: dict[str, str]

    @property
    def fields(self) -> dict[str, str]:
        """All fields mapped to their types, sorted by name."""
        return dict(sorted({**self.required, **self.optional}.items()))

    def of_type(self, *types: str) -> list[str]:
        """Return the names of the fields that have one of the given types."""
        return [name for name, field_type in self.fields.items() if field_type in types]


def _fields(**names_by_type: str) -> dict[str, str]:
    return {
        name: field_type
        for field_type, names in names_by_type.items()
        for name in names.split()
    }


# The 46 fields of a submission in the dump format.
SUBMISSION_FORMAT = RecordFormat(
    SUBMISSION,
    required=_fields(
        string="author id permalink selftext subreddit title url",
        boolean="is_self over_18",
        int32="num_comments",
        int64="score",
        time="created_utc edited retrieved_on",
        anything="media media_embed",
    ),
    optional=_fields(
        string="""author_flair_css_class author_flair_text distinguished domain link_flair_css_class
            link_flair_text parent_whitelist_status subreddit_id subreddit_type suggested_sort thumbnail
            whitelist_status""",
        boolean="""archived brand_safe contest_mode hidden hide_score is_crosspostable
            is_reddit_media_domain is_video locked pinned spoiler stickied""",
        int32="gilded num_crossposts",
        uint64="thumbnail_height thumbnail_width",
        anything="secure_media secure_media_embed",
    ),
)

# The 80 fields of a comment in the dump format.
COMMENT_FORMAT = RecordFormat(
    COMMENT,
    required=_fields(
        string="author body id link_id subreddit subreddit_id",
        int64="gilded score",
        time="created_utc edited retrieved_on",
    ),
    optional=_fields(
        string="""approved_by author_flair_background_color author_flair_css_class author_flair_template_id
            author_flair_text author_flair_text_color author_flair_type author_fullname banned_by body_sha1
            collapsed_reason collapsed_reason_code comment_type distinguished mod_note mod_reason_by
            mod_reason_title name permalink removal_reason rte_mode subreddit_name_prefixed subreddit_type
            unrepliable_reason""",
        boolean="""archived author_cakeday author_is_blocked author_patreon_flair author_premium can_gild
            can_mod_post collapsed editable is_submitter locked no_follow saved score_hidden send_replies
            stickied""",
        int64="controversiality downs nest_level total_awards_received ups",
        uint64="approved_at_utc banned_at_utc",
        time="created edited_on updated_on",
        string_or_int64="parent_id",
        anything="""_meta associated_award collapsed_because_crowd_control expression_asset_data gildings
            likes media_metadata num_reports replies report_reasons top_awarded_type
            user_reports_dismissed""",
        array="all_awardings author_flair_richtext awarders mod_reports treatment_tags user_reports",
    ),
)

FORMATS = {SUBMISSION: SUBMISSION_FORMAT, COMMENT: COMMENT_FORMAT}
