{{tag_login_frequency}}
