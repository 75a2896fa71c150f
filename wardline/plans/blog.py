"""Generate a blog post from each topic brief, then a header image and a voice-over from the post."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower

from wardline.models import offline
from wardline.models.calls import CallLimits, Model
from wardline.operators.joins import enrich
from wardline.operators.saved_stages import run_checkpointed_stages
from wardline.operators.stages import Stage, failed_stages
from wardline.sources.scratch import new_scratch_folder
from wardline.sources.tables import read_table


@dataclass(frozen=True)
class BlogModels:
    """The four models used by the blog pipeline and their call settings."""

    writer: Model = offline.TEXT
    describer: Model = offline.TEXT
    painter: Model = offline.IMAGE_MODEL
    speaker: Model = offline.SPEECH
    voice: str = "alloy"
    limits: CallLimits = CallLimits()

    def stages(self) -> list[Stage]:
        """Return the ``blog`` stage and its two downstream branches: ``description`` -> ``image``, and ``audio``."""
        blog = Stage(
            "blog",
            self.writer,
            source="text",
            instruction="Write a blog post.",
            mission="You write lively posts of about 300 words, with subheadings and a closing call to action.",
            params={"max_tokens": 2_000},
            limits=self.limits,
        )
        description = Stage(
            "description",
            self.describer,
            source="blog",
            instruction="Describe a header image.",
            mission="You brief an image model in two or three sentences. The picture holds no lettering.",
            params={"max_tokens": 200},
            limits=self.limits,
        )
        image = Stage(
            "image",
            self.painter,
            source="description",
            instruction="Draw this.",
            mission="The picture heads a blog post.",
            params={"size": "1024x1024", "quality": "standard"},
            media_type="image/png",
            limits=self.limits,
        )
        audio = Stage(
            "audio",
            self.speaker,
            source="blog",
            mission="You read a blog post aloud.",
            params={"voice": self.voice},
            media_type="audio/mpeg",
            limits=self.limits,
        )
        return [blog, description, image, audio]


def run_blog_media(
    briefs: DataFrame, models: BlogModels, output: str
) -> dict[str, DataFrame]:
    """Generate and checkpoint all four outputs for each brief. Reruns generate only the missing outputs."""
    return run_checkpointed_stages(briefs, "id", models.stages(), output)


def blog_media_fanout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: BlogModels = BlogModels(),
) -> DataFrame:
    """Run the blog pipeline and return one row per brief with its four outputs and any failed stages."""
    briefs = read_table(spark, data_dir, "topic_briefs")
    results = run_blog_media(
        briefs, models, output or new_scratch_folder(spark, "media")
    )
    output_col = col("output")
    columns = {
        "blog": output_col.alias("blog"),
        "description": output_col.alias("description"),
        "image": lower(F.hex(output_col)).alias("image_hex"),
        "audio": length(output_col).cast("bigint").alias("audio_bytes"),
    }
    stages = models.stages()
    dfs = [
        results[stage.name].select(
            "id", columns[stage.name], col("error").alias(stage.error)
        )
        for stage in stages
    ]
    joined = enrich(briefs.select("id"), dfs, "id").withColumn(
        "failed_stages", failed_stages(stages)
    )
    return joined.drop(*(stage.error for stage in stages))
