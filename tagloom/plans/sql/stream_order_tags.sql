{{order_tags}}
