FROM {{order_losses}} WHERE lost_lines > 0
