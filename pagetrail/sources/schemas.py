"""Explicit schemas, which avoid the extra input scan and schema drift that come with inference."""

CLICK_COLUMNS = ("prev_id", "curr_id", "n", "prev_title", "curr_title", "type")
CLICK_IDS = ("prev_id", "curr_id")
ARTICLE_COLUMNS = ("id", "text", "title")
ARTICLE_IDS = ("id",)

CLICKS_SCHEMA = "prev_id string, curr_id string, n string, prev_title string, curr_title string, type string"
ARTICLES_SCHEMA = "id string, text string, title string"
RAW_LINES_SCHEMA = "file_name string, line_no bigint, line string"
TOPICS_SCHEMA = "topic string, list_order int"
ARTICLE_LABELS_SCHEMA = "id string, topic string, held_out boolean"
CLICK_FEED_SCHEMA = (
    f"record_id bigint, counted_at timestamp, received_at timestamp, {CLICKS_SCHEMA}"
)
ARTICLE_REVISIONS_SCHEMA = f"revision_id bigint, edited_at timestamp, received_at timestamp, {ARTICLES_SCHEMA}, deleted boolean"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

TABLE_SCHEMAS = {
    "clickstream": CLICKS_SCHEMA,
    "articles": ARTICLES_SCHEMA,
    "clickstream_lines": RAW_LINES_SCHEMA,
    "article_lines": RAW_LINES_SCHEMA,
    "topics": TOPICS_SCHEMA,
    "article_labels": ARTICLE_LABELS_SCHEMA,
    "click_feed": CLICK_FEED_SCHEMA,
    "article_revisions": ARTICLE_REVISIONS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}
