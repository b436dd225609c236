-- The fields of each kind of record in the dump format.
SELECT kind, is_required, field_type, unnest(regexp_split_to_array(names, '\s+')) AS field
FROM (VALUES
    ('submission', true, 'string', 'author id permalink selftext subreddit title url'),
    ('submission', true, 'boolean', 'is_self over_18'),
    ('submission', true, 'int32', 'num_comments'),
    ('submission', true, 'int64', 'score'),
    ('submission', true, 'time', 'created_utc edited retrieved_on'),
    ('submission', true, 'anything', 'media media_embed'),
    ('submission', false, 'string', 'author_flair_css_class author_flair_text distinguished domain
        link_flair_css_class link_flair_text parent_whitelist_status subreddit_id subreddit_type suggested_sort
        thumbnail whitelist_status'),
    ('submission', false, 'boolean', 'archived brand_safe contest_mode hidden hide_score is_crosspostable
        is_reddit_media_domain is_video locked pinned spoiler stickied'),
    ('submission', false, 'int32', 'gilded num_crossposts'),
    ('submission', false, 'uint64', 'thumbnail_height thumbnail_width'),
    ('submission', false, 'anything', 'secure_media secure_media_embed'),
    ('comment', true, 'string', 'author body id link_id subreddit subreddit_id'),
    ('comment', true, 'int64', 'gilded score'),
    ('comment', true, 'time', 'created_utc edited retrieved_on'),
    ('comment', false, 'string', 'approved_by author_flair_background_color author_flair_css_class
        author_flair_template_id author_flair_text author_flair_text_color author_flair_type author_fullname
        banned_by body_sha1 collapsed_reason collapsed_reason_code comment_type distinguished mod_note
        mod_reason_by mod_reason_title name permalink removal_reason rte_mode subreddit_name_prefixed
        subreddit_type unrepliable_reason'),
    ('comment', false, 'boolean', 'archived author_cakeday author_is_blocked author_patreon_flair author_premium
        can_gild can_mod_post collapsed editable is_submitter locked no_follow saved score_hidden send_replies
        stickied'),
    ('comment', false, 'int64', 'controversiality downs nest_level total_awards_received ups'),
    ('comment', false, 'uint64', 'approved_at_utc banned_at_utc'),
    ('comment', false, 'time', 'created edited_on updated_on'),
    ('comment', false, 'string_or_int64', 'parent_id'),
    ('comment', false, 'anything', '_meta associated_award collapsed_because_crowd_control expression_asset_data
        gildings likes media_metadata num_reports replies report_reasons top_awarded_type user_reports_dismissed'),
    ('comment', false, 'array', 'all_awardings author_flair_richtext awarders mod_reports treatment_tags user_reports')
) AS formats (kind, is_required, field_type, names)
