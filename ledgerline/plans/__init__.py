"""The commerce layer: feeds, fact, reports and jobs bound to the four contracts."""
