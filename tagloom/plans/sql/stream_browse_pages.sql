{{tag_browse_pages}}
