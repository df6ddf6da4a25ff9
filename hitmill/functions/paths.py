"""Request path parsing and classification. Paths are not URL-decoded or normalised."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions of static assets that a browser fetches automatically to render a page.
EMBEDDED_EXTENSIONS = (
    "css",
    "gif",
    "ico",
    "jpeg",
    "jpg",
    "js",
    "png",
    "svg",
    "webp",
    "woff2",
)


def is_page(path: Column) -> Column:
    """Check whether the path is a page rather than an image, download or script."""
    return path.endswith("/") | path.endswith(".html")


def is_embedded(path: Column) -> Column:
    """Check whether the path is an image, stylesheet, script or font."""
    return F.substring_index(path, ".", -1).isin(*EMBEDDED_EXTENSIONS)


def extension_of(path: Column) -> Column:
    """Extract the lowercased file extension (up to five letters or digits); empty if none."""
    return F.lower(F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})\z", 1))


def section_of(path: Column) -> Column:
    """Extract the segment between the first two slashes; empty if there is only one slash."""
    return F.regexp_extract(path, "^/([^/]*)/", 1)


def depth_of(path: Column) -> Column:
    """Return the directory depth (slash count minus one); 0 for the root and its files."""
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/"))) - 1


def ancestor_at(path: Column, depth: Column) -> Column:
    """Return the ancestor directory at ``depth``, which must not exceed the path's own depth."""
    return F.concat(
        F.call_function("substring_index", path, F.lit("/"), depth + 1), F.lit("/")
    )
