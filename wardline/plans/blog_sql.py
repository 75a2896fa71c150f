"""DuckDB reference query for ``blog`` with the offline models."""

from wardline.plans.common_sql import offline_text

BLOG_MEDIA = f"""
WITH texts AS (
    SELECT id, text, {offline_text("Write a blog post.", "text")} AS blog,
           {offline_text("Describe a header image.", "blog")} AS description,
           'Draw this.' || chr(10) || chr(10) || description AS image_prompt
    FROM topic_briefs
)
SELECT id, blog, description, CASE WHEN length(image_prompt) <= 4000 THEN sha256(image_prompt) END AS image_hex,
       CASE WHEN length(blog) <= 8000 THEN strlen(blog) END AS audio_bytes,
       list_filter([
           CASE WHEN text NOT NULL AND blog IS NULL THEN 'blog' END,
           CASE WHEN blog NOT NULL AND description IS NULL THEN 'description' END,
           CASE WHEN description NOT NULL AND image_hex IS NULL THEN 'image' END,
           CASE WHEN blog NOT NULL AND audio_bytes IS NULL THEN 'audio' END
       ], lambda stage: stage NOT NULL) AS failed_stages
FROM texts
"""
