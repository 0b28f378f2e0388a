"""Avatar storage audit: uploaded files checked against the upload rules.

Rules of the ``avatars`` bucket: at most 5,242,880 bytes; JPEG, PNG or WebP;
a signed-in writer may write only inside a first folder named by their own id;
an anonymous writer (an invitee before sign-up) only inside
``pending/<code>/`` while that exact code has a live invite. Anyone may read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AVATAR_BUCKET = "avatars"
AVATAR_MAX_BYTES = 5_242_880
IMAGE_TYPES = ["image/jpeg", "image/png", "image/webp"]
PENDING_FOLDER = "pending"


def audit_avatar_objects(objects: DataFrame, invites: DataFrame) -> DataFrame:
    """Each distinct row of ``objects`` with a flag per rule, ``allowed`` and the first broken ``rule``.

    An invite is live from its creation until it lapses or is settled, compared
    with the time of the upload. A flag is null where the size or type is unknown,
    and so is ``allowed`` unless another rule is broken.
    """
    parts = F.split("name", "/")
    folder = lambda k: F.when(F.size(parts) > k + 1, F.get(parts, F.lit(k)))
    o = objects.distinct()
    guests = o.where(F.col("writer_id").isNull() & (folder(0) == PENDING_FOLDER)).select(
        "id", folder(1).alias("code"), F.col("created_at").alias("uploaded_at"))
    terms = invites.select("code", "created_at", F.least("expires_at", "reviewed_at").alias("ends_at"))
    invited = (guests.join(terms, "code")
               .where((F.col("uploaded_at") >= F.col("created_at")) & (F.col("uploaded_at") < F.col("ends_at")))
               .select("id").distinct().withColumn("invited", F.lit(True)))
    own = F.when(F.col("writer_id").isNotNull(), folder(0) == F.col("writer_id")).otherwise(F.col("invited"))
    rules = {
        "bucket": F.coalesce(F.col("bucket_id") == AVATAR_BUCKET, F.lit(False)),
        "size": F.col("size_bytes") <= AVATAR_MAX_BYTES,
        "type": F.col("mime_type").isin(IMAGE_TYPES),
        "folder": F.coalesce(own, F.lit(False)),
    }
    flags = [F.col(f"{name}_ok") for name in rules]
    return (o.join(invited, "id", "left").withColumns({f"{name}_ok": ok for name, ok in rules.items()})
            .withColumn("allowed", flags[0] & flags[1] & flags[2] & flags[3])
            .withColumn("rule", F.coalesce(*[F.when(~F.col(f"{name}_ok"), F.lit(name)) for name in rules]))
            .drop("invited"))
