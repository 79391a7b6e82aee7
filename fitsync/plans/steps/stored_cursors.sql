{{logged_cursors}}
