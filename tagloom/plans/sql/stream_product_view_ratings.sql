{{product_view_ratings}}
