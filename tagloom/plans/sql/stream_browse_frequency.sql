{{tag_browse_frequency}}
