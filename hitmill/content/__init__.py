"""Content analytics: popular pages, bandwidth, and requests joined to the site's file history."""
