SELECT * FROM dim_visitor
