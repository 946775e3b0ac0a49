SELECT edge_type, src_id, dst_id FROM edges
