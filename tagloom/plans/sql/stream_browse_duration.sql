{{tag_browse_duration}}
