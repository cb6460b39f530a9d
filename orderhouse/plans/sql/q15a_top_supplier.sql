-- include plans/q15_top_supplier
