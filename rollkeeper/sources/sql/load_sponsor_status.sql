SELECT * FROM status_current WHERE sponsor_id = 'o''brel-02'
