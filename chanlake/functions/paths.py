"""Reading the message id and channel from stored photo paths (`.../images/<channel>/<message_id>.jpg`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions the detector accepts, matched case-sensitively.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png", ".webp")


def path_segments(path: Column) -> Column:
    """Path components, ignoring empty and '.' components as a path parser does."""
    return F.filter(F.split(path, "/"), lambda s: (s != "") & (s != "."))


def file_name(path: Column) -> Column:
    return F.element_at(path_segments(path), -1)


def file_stem(path: Column) -> Column:
    """The file name without its last extension; a leading dot does not start an extension."""
    name = file_name(path)
    return F.when(name.rlike(r"^.+\.[^.]*$"), F.regexp_extract(name, r"^(.+)\.[^.]*$", 1)).otherwise(name)


def message_id_from_path(path: Column) -> Column:
    """The stem as a base-10 integer, else NULL.

    Integer syntax follows Python's int(): surrounding whitespace and a sign are allowed, and single
    underscores may separate digits ('0_002' gives 2).
    """
    stem = F.trim(file_stem(path), F.lit(" \t\n\r\f\u000b"))
    ok = stem.rlike(r"^[+-]?[0-9]+(_[0-9]+)*$")
    return F.when(ok, F.regexp_replace(stem, "_", "").try_cast("bigint"))


def channel_from_path(path: Column) -> Column:
    """The component right after the first 'images' component, or NULL when none follows."""
    segs = path_segments(path)
    pos = F.array_position(segs, "images")
    return F.when((pos > 0) & (pos < F.size(segs)), F.try_element_at(segs, (pos + 1).cast("int")))


def channel_folder_from_path(path: Column) -> Column:
    """The folder right after the first 'images' component; NULL for files directly under 'images/'."""
    segs = path_segments(path)
    pos = F.array_position(segs, "images")
    return F.when((pos > 0) & (pos + 1 < F.size(segs)), F.try_element_at(segs, (pos + 1).cast("int")))


def is_detector_image(path: Column) -> Column:
    """Whether the detector is given this file: a lower-case jpg, jpeg, png or webp extension."""
    cond = F.lit(False)
    for ext in IMAGE_EXTENSIONS:
        cond = cond | path.endswith(ext)
    return cond


def image_path_for(channel: Column, message_id: Column, images_dir: str = "data/raw/images") -> Column:
    """Where the collector stores a post's photo: `<images_dir>/<channel>/<message_id>.jpg`."""
    return F.concat(F.lit(images_dir.rstrip("/") + "/"), channel, F.lit("/"), message_id.cast("string"), F.lit(".jpg"))
